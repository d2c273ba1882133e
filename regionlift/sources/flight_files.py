"""Read and write the JSON exchange format for flights, which has one array of objects per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions import json_values
from regionlift.functions.dates import parse_date_strict
from regionlift.sources import folders

# Maps flight column names to JSON field names.
_JSON_FIELD_NAMES = {
    "flight_id": "id",
    "flight_name": "name",
    "start_date": "start",
    "end_date": "end",
    "test_regions": "test",
    "control_regions": "control",
}
_JSON_SCHEMA = f"array<struct<{', '.join(f'`{name}`: variant' for name in _JSON_FIELD_NAMES.values())}>>"
_DATE_PATTERN = "yyyy-MM-dd"
_IDS_PER_FILE = 10_000


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's `body` into one row per object, with its array `position` and raw `text`.

    A body that is not exactly one JSON array produces a single row with `readable` set to false. Missing and
    malformed fields are null, and unknown fields are ignored.
    """
    body = F.col("body")
    document = F.col("document")
    entry = F.col("entry")
    parsed = files.withColumn(
        "document", json_values.parse_wrapped_json(body)
    ).withColumns(
        {
            "entries": json_values.extract_single_value(document, body, _JSON_SCHEMA),
            "texts": json_values.extract_single_value(document, body, "array<variant>"),
        }
    )
    is_readable = F.col("entries").isNotNull()
    exploded = parsed.select(
        "*", F.posexplode_outer("entries").alias("position", "entry")
    )
    return exploded.filter(~is_readable | F.col("position").isNotNull()).select(
        *(name for name in files.columns if name != "body"),
        is_readable.alias("readable"),
        "position",
        F.when(is_readable, F.to_json(F.get("texts", "position")))
        .otherwise(body)
        .alias("text"),
        json_values.variant_to_long(entry["id"]).alias("flight_id"),
        json_values.text_value(entry["name"]).alias("flight_name"),
        parse_date_strict(json_values.text_value(entry["start"]), _DATE_PATTERN).alias(
            "start_date"
        ),
        parse_date_strict(json_values.text_value(entry["end"]), _DATE_PATTERN).alias(
            "end_date"
        ),
        json_values.variant_to_string_array(entry["test"]).alias("test_regions"),
        json_values.variant_to_string_array(entry["control"]).alias("control_regions"),
    )


def write_files(flights: DataFrame, path: str) -> None:
    """Write flights sorted by id, with one file per range of 10,000 ids."""
    entry = F.struct(
        *(F.col(column).alias(name) for column, name in _JSON_FIELD_NAMES.items())
    )
    body = F.to_json(F.sort_array(F.collect_list(entry)), {"dateFormat": _DATE_PATTERN})
    bodies = flights.groupBy(F.floor(F.col("flight_id") / _IDS_PER_FILE)).agg(
        body.alias("body")
    )
    writer = (
        bodies.select("body").write.mode("overwrite").option("maxRecordsPerFile", 1)
    )
    writer.text(folders.ensure_replaceable(flights.sparkSession, path, ".txt"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of files as input for `parse_files`, using the modification time as `exported_at`."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_name").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("body"),
    )
