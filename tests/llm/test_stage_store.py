"""Tests for pipeline checkpointing and recovery, using synthetic documents and stub stages that record their calls."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from regionlift.llm.stage_store import StageStore
from regionlift.llm.tables import SCHEMAS
from tests.llm.corpora import make_documents, table


def corpus(spark, data_dir, texts):
    make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [], SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []
    suffixes = {
        "first": F.lit(" 1"),
        "second": F.col("text").cast("int").cast("string"),
    }

    def make_stage(name):
        def transform(_spark, docs_df, _data_dir):
            stage_calls.append(name)
            return docs_df.withColumn("text", F.concat("text", suffixes[name]))

        return name, transform

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, suffixes)))
    data_dir = corpus(spark, tmp_path / "corpus", ["a", None])
    output_dir = str(tmp_path / "output")
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    suffixes["second"] = F.lit(" 2")
    results = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    assert {row.text for row in results["second"].collect()} == {"a 1 2", None}
    corpus_pipeline.main([data_dir, output_dir])
    assert capsys.readouterr().out == "first: 2 rows\nsecond: 2 rows\n"
    assert stage_calls == ["first", "second", "second"]

    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_with_checkpoints(
            spark, corpus(spark, tmp_path / "another", ["b"]), output_dir
        )


def test_reads_empty_checkpoint_and_ignores_uncommitted_output(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    make_documents(spark, ["left behind"]).write.parquet(f"{tmp_path}/filter/attempt-1")
    assert store.read("filter") is None
    store.write("filter", make_documents(spark, []))
    assert store.read("filter").collect() == []
