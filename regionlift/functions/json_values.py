"""Strict parsing of JSON that may be truncated, have trailing garbage or contain incorrect types.

Documents are parsed to VARIANT and cast to a declared schema whose leaf fields are still VARIANT. The
extractors below accept a leaf only if it has the expected JSON type, so an invalid field becomes
null without affecting the other fields.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_CONF_LOCK = threading.RLock()


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Allow duplicate JSON keys for jobs run inside this context. The last value for a key is used.

    Spark exposes this only as a session config, so it is guarded by a thread lock and restored on exit.
    """
    with _CONF_LOCK:
        previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
        try:
            yield
        finally:
            spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def parse_wrapped_json(text: Column) -> Column:
    """Wrap `text` in a JSON array with its checksum as the last element, and parse it.

    Spark's parser stops after the first complete value and ignores the rest. Appending the
    checksum makes trailing garbage fail the parse; `extract_single_value` unwraps the result.
    """
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.crc32(text).cast("string"), F.lit("]"))
    )


def extract_single_value(parsed: Column, text: Column, schema: str) -> Column:
    """Unwrap `parse_wrapped_json(text)` as `schema`; null unless `text` is exactly one value of that schema."""
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.crc32(text)
    return F.when(checksum_matches, F.try_variant_get(parsed, "$[0]", schema))


def text_value(leaf: Column) -> Column:
    return F.when(F.schema_of_variant(leaf) == "STRING", leaf.try_cast("string"))


def variant_to_long(leaf: Column) -> Column:
    return F.when(F.schema_of_variant(leaf) == "BIGINT", leaf.try_cast("bigint"))


def quoted_integer_value(leaf: Column) -> Column:
    """Extract a quoted integer, as written by exports. Unquoted integers are also accepted."""
    digits = text_value(leaf)
    return F.coalesce(
        F.when(digits.rlike(r"\A-?[0-9]+\z"), digits.try_cast("bigint")),
        variant_to_long(leaf),
    )


def number_value(leaf: Column) -> Column:
    """Extract a finite JSON number as a double, or return null for any other value."""
    number = F.when(
        F.schema_of_variant(leaf).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
        leaf.try_cast("double"),
    )
    return F.when(F.abs(number) < float("inf"), number)


def variant_to_string_array(leaf: Column) -> Column:
    """Extract an array containing only strings and nulls, or return null for any other value."""
    is_string_array = F.schema_of_variant(leaf).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, leaf.try_cast("array<string>"))
