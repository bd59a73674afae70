"""End-to-end pipeline tests that check each stage's changes propagate downstream."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from salescurve.llm.packing import assemble_sequences
from salescurve.llm.queries import default_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    needs_tokenizer,
    random_text,
    replace_words,
)
from tests.support import to_sorted_tuples

pytestmark = needs_tokenizer


def write_tables(
    spark, folder, docs, toxicity_labels: dict[int, int], benchmark_items: list[str]
) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(
        list(toxicity_labels.items()), "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The insult and the email address are made up for this test.
    clean_rows = [(doc_id, random_text(doc_id, 120)) for doc_id in range(100, 300)]
    toxic_rows = [
        (doc_id, f"{random_text(100 + doc_id, 120)} zorbak") for doc_id in range(40)
    ]
    near_duplicate_row = (300, replace_words(clean_rows[50][1], [0]))
    contaminated_row = (301, f"{random_text(1, 50)} {random_text(2, 20)}")
    rows = [
        *clean_rows,
        *toxic_rows,
        near_duplicate_row,
        contaminated_row,
        (302, "write to ana@example.com"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    toxicity_labels = {
        doc_id: int(doc_id < 100) for doc_id, _ in clean_rows + toxic_rows[:30]
    }
    write_tables(spark, tmp_path, docs, toxicity_labels, [random_text(2, 20)])

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    expected = Counter(rows)
    changes_by_stage = {
        "toxicity": (toxic_rows, []),
        "near_duplicates": ([near_duplicate_row, EDGE_CASE_ROWS[7]], []),
        "decontamination": ([contaminated_row], []),
        "personal_data": (
            [(302, "write to ana@example.com")],
            [(302, "write to <EMAIL>")],
        ),
    }
    for stage_name, (removed, added) in changes_by_stage.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        expected = expected - Counter(removed) + Counter(added)
        assert output_df.dtypes == docs.dtypes
        assert Counter(to_sorted_tuples(output_df, "doc_id", "text")) == expected
        assert output_df.where(col("n_chars") != F.length("text")).isEmpty()
    assert to_sorted_tuples(pieces.where("piece = 0"), "doc_id") == to_sorted_tuples(
        output_df, "doc_id"
    )


def test_final_stage_writes_sequence_token_ids(spark, tmp_path):
    rows = [(1, random_text(1, 3000)), (2, random_text(2, 40)), (3, "")]
    _, final_stage = corpus_pipeline.STAGES[-1]
    final_stage(spark, documents(spark, rows), str(tmp_path)).write.parquet(
        f"{tmp_path}/out"
    )
    pieces = spark.read.parquet(f"{tmp_path}/out")

    ids_by_sequence = dict(
        to_sorted_tuples(assemble_sequences(pieces), "sequence_id", "ids")
    )
    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    placements = to_sorted_tuples(
        pieces, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        ids_by_doc[doc_id] += ids_by_sequence[sequence_id][offset : offset + length]
    encode = Tokenizer.from_file(str(default_tokenizer_path())).encode
    assert ids_by_doc == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), {}, [])
    assert to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
