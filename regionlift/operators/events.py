"""Flatten the nested export into the event fields used by sessions and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import parse_shard_date
from regionlift.functions.numbers import AMOUNT_TYPE, rounded_total
from regionlift.functions.params import ENGAGED_KEY, SESSION_ID_KEY, param
from regionlift.functions.reuse import built_once

# The export's placeholder for an unknown location or order number.
NOT_SET = "(not set)"

SESSION_INPUT_COLUMNS = (
    "dt",
    "user_pseudo_id",
    "event_timestamp",
    "event_name",
    "sid",
    "country",
    "region",
    "city",
    "engaged",
    "purchase_revenue",
    "src",
    "med",
    "gclid",
)


def flatten(export: DataFrame) -> DataFrame:
    """Return one flat row per exported row. Missing arrays, keys and structs yield nulls and never drop rows.

    Unused columns are pruned down to individual Parquet leaf fields.
    """
    return export.select(*_flattened_columns())


@built_once
def _flattened_columns() -> tuple[Column | str, ...]:
    return (
        parse_shard_date("event_date").alias("dt"),
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        extract_session_id().alias("sid"),
        "geo.country",
        "geo.region",
        "geo.city",
        F.coalesce(
            param(ENGAGED_KEY, "string_value"),
            param(ENGAGED_KEY, "int_value").cast("string"),
        ).alias("engaged"),
        "ecommerce.purchase_revenue",
        F.col("collected_traffic_source.manual_source").alias("src"),
        F.col("collected_traffic_source.manual_medium").alias("med"),
        "collected_traffic_source.gclid",
        "ecommerce.transaction_id",
        F.col("device.category").alias("device"),
        "table_suffix",
        "landed_at",
    )


def extract_session_id() -> Column:
    return param(SESSION_ID_KEY, "int_value")


def is_event_named(name: str) -> Column:
    return F.col("event_name") == name


def is_purchase() -> Column:
    return is_event_named("purchase")


def purchase_amount() -> Column:
    """Return the exact purchase amount, or null for other events even if they have revenue."""
    return F.when(is_purchase(), F.col("purchase_revenue").cast(AMOUNT_TYPE))


def purchase_revenue(condition: Column | None = None) -> Column:
    """Return the rounded sum of a group's purchase amounts, optionally filtered by `condition`."""
    return rounded_total(
        purchase_amount() if condition is None else F.when(condition, purchase_amount())
    )


def event_digest() -> Column:
    """Hash a flat event's session input columns. Summing the hashes gives an order-independent checksum."""
    return F.hash(*SESSION_INPUT_COLUMNS, *map(F.isnull, SESSION_INPUT_COLUMNS)).cast(
        "long"
    )


def content_fingerprint(export: DataFrame) -> Column:
    """Hash every column of an exported row except `landed_at`.

    Shuffling this hash instead of the nested row greatly reduces shuffle size.
    """
    content = F.struct(*(name for name in export.columns if name != "landed_at"))
    return F.unhex(F.sha2(F.to_json(content), 256))
