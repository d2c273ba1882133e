"""Schemas and readers for a corpus's input tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlift.sources import folders

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_SMALL_FILE_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned, as it would otherwise use only one core."""
    docs_df = read_table(spark, folder, "documents")
    if (
        len(docs_df.inputFiles()) == 1
        and folders.file_size(spark, f"{folder}/documents.parquet") <= _SMALL_FILE_BYTES
    ):
        return docs_df.repartition(spark.sparkContext.defaultParallelism)
    return docs_df
