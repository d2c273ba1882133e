"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.llm.tables import SCHEMAS
from tests.comparing import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\ufeffmark",
    "😀 naïve e\u0301 İ ß 日本語",
    "same",
    "same",
    "x" * 200_000,
]
_SYLLABLES = "ba de ki lo mu na pe ri so tu va an er in on st th ch".split()


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("site",),
) -> DataFrame:
    rows = [
        (i, text, "en", sources[i % len(sources)], None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return table(spark, rows, SCHEMAS["documents"])


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it does not start a Python worker."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    arrow_table = pa.Table.from_pylist(
        [dict(zip(empty_table.column_names, row)) for row in rows], empty_table.schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys([*column_names, "odd.name"], F.lit("kept")))


def values(docs_df: DataFrame, column: Column) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return (
        docs_df.select("doc_id", column.alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def read_document_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_sql_on_documents(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
