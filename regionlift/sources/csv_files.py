"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from regionlift.sources import folders

# RFC 4180 quoting. Whitespace is preserved; empty strings are written as "" and nulls as unquoted empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads a field as null if it equals `nullValue`, which defaults to the empty string. With a
# sentinel that the writer never produces, only unquoted empty fields are read as null.
_NULL_SENTINEL = "\x00null\x00"


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write `df` to `folder`/`name`, overwriting any previous export of that name, and return the path.

    Other contents of `folder` are preserved. Array columns are serialized as JSON because CSV has no array type.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot name an export.")
    json_cols = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    }
    path = folders.ensure_replaceable(df.sparkSession, f"{folder}/{name}", ".csv")
    df.withColumns(json_cols).hint("rebalance").write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path, lineSep="\n")
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with any line ending, failing on a header or value that does not match `schema`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
        enforceSchema=False,
    )
