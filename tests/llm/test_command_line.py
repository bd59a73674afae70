"""Tests for running the corpus operators from the command line."""

import pytest

from salescurve.llm import queries
from salescurve.llm.__main__ import JOBS, main
from tests.support import to_sorted_tuples


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert [job.__name__ for job in JOBS if job.__name__ not in help_words] == []


def test_job_writes_all_rows_and_columns(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "plain words"), (2, None)], "doc_id long, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(
        [
            "document_licenses",
            "--source",
            str(tmp_path),
            "--destination",
            f"{tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert to_sorted_tuples(output_df, "doc_id", "n_matches") == [(1, 0), (2, 0)]
    assert output_df.columns == queries.document_licenses(spark, str(tmp_path)).columns
