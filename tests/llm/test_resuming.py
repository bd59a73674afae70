"""Tests for resuming a failed pipeline after its last completed stage without overwriting output."""

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

import corpus_pipeline
from tests.support import to_sorted_tuples


@pytest.fixture
def tables(spark, tmp_path) -> str:
    docs = spark.range(3).select(col("id").alias("doc_id"), lit("").alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def install_fake_stages(monkeypatch, stage_names: str, stopping: str = "") -> list[str]:
    """Patch in one stage per letter that appends that letter to each text. Return the call log."""
    calls = []

    def make_stage(name: str):
        def stage(spark, docs, folder):
            calls.append(name)
            suffix = raise_error("stopped") if name == stopping else lit(name)
            return docs.withColumn("text", concat("text", suffix))

        return stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_stage(name)) for name in stage_names]
    )
    return calls


def test_resume_runs_only_incomplete_stages(spark, tables, monkeypatch):
    install_fake_stages(monkeypatch, "abc", stopping="b")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables, f"{tables}/out")

    for expected_calls in (["b", "c"], []):
        calls = install_fake_stages(monkeypatch, "abc")
        result = corpus_pipeline.run(spark, tables, f"{tables}/out", resume=True)
        assert calls == expected_calls
        assert to_sorted_tuples(result) == [(0, "abc"), (1, "abc"), (2, "abc")]


def test_running_upstream_stage_invalidates_downstream_outputs(
    spark, tables, monkeypatch
):
    install_fake_stages(monkeypatch, "ac")
    first_result = corpus_pipeline.run(spark, tables, f"{tables}/out", resume=True)
    calls = install_fake_stages(monkeypatch, "abc")
    second_result = corpus_pipeline.run(spark, tables, f"{tables}/out", resume=True)
    assert calls == ["b", "c"]
    assert to_sorted_tuples(second_result, "text") == [("abc",)] * 3
    assert to_sorted_tuples(first_result, "text") == [("ac",)] * 3


def test_rejects_non_empty_destination_before_running_stages(
    spark, tables, monkeypatch
):
    calls = install_fake_stages(monkeypatch, "a")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, tables, tables)
    assert calls == []
