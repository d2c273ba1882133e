"""Parse raw JSON Lines extracts of the export: one event per line, with integers encoded as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from regionlift.functions import json_values
from regionlift.functions.dates import parse_date_strict
from regionlift.sources import schemas

LOADED = "loaded"
MALFORMED = "malformed"
BAD_DATE = "bad_date"

_LEAF_READERS = {
    StringType: json_values.text_value,
    LongType: json_values.quoted_integer_value,
    DoubleType: json_values.number_value,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the export's nested event fields and add a `status` column.

    A line is malformed unless it is exactly one JSON object, and has a bad date unless its event_date
    is a valid `yyyyMMdd` date. Any other missing or invalid field becomes null. Evaluate the
    result inside `repeated_keys_allowed`, or objects with duplicate keys are marked as malformed.
    """
    event_schema = StructType.fromDDL(schemas.EVENT_FIELDS)
    line = F.col("line")
    parsed = lines.withColumn(
        "document", json_values.parse_wrapped_json(line)
    ).withColumn(
        "document",
        json_values.extract_single_value(
            F.col("document"), line, _variant_schema(event_schema)
        ),
    )
    typed = parsed.withColumns(
        {
            field.name: _cast_variant(F.col("document")[field.name], field.dataType)
            for field in event_schema
        }
    )
    status = (
        F.when(F.col("document").isNull(), MALFORMED)
        .when(parse_date_strict(F.col("event_date"), "yyyyMMdd").isNull(), BAD_DATE)
        .otherwise(LOADED)
    )
    return typed.withColumn("status", status).drop("document")


def _variant_schema(data_type: DataType) -> str:
    """Return the DDL for `data_type` with every leaf type replaced by VARIANT."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{field.name}: {_variant_schema(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_variant_schema(data_type.elementType)}>"
    return "variant"


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_variant(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant(element, data_type.elementType)
        )
    return _LEAF_READERS[type(data_type)](value)
