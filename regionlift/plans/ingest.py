"""Ingest raw JSON extracts into date partitions and quarantine malformed lines."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.dates import parse_shard_date
from regionlift.functions.json_values import repeated_keys_allowed
from regionlift.operators.events import extract_session_id
from regionlift.runtime import scratch
from regionlift.sources import schemas
from regionlift.sources.event_lines import LOADED, parse_lines
from regionlift.sources.tables import AppendTable, distinct_values

_LINE_KEY = ["file_name", "line_id"]
_LINE_FIELDS = "file_name string, line_id bigint"


@dataclass(frozen=True)
class ExtractStore:
    """The events and quarantine tables under `root`. Each input line is written exactly once, to one of them."""

    spark: SparkSession
    root: str

    @property
    def events(self) -> AppendTable:
        schema = f"{_LINE_FIELDS}, {schemas.EVENT_FIELDS}, batch string"
        return AppendTable(
            self.spark, f"{self.root}/loaded_events", schema, "event_date", large=True
        )

    @property
    def quarantine(self) -> AppendTable:
        schema = f"{_LINE_FIELDS}, line string, status string, batch string"
        return AppendTable(
            self.spark, f"{self.root}/quarantine", schema, "status", large=True
        )

    def load(self, lines: DataFrame) -> None:
        """Append new lines, skipping any whose file name and line id are already stored.

        If a JSON object has duplicate keys, the last value is used.
        """
        is_loaded = F.col("status") == LOADED
        batch_id = uuid.uuid4().hex
        with scratch(self.spark, "parsed-lines") as stage:
            with repeated_keys_allowed(self.spark):
                parsed = stage(
                    parse_lines(lines).withColumn(
                        "line", F.when(~is_loaded, F.col("line"))
                    )
                )
            for table, df in (
                (self.events, parsed.filter(is_loaded)),
                (self.quarantine, parsed.filter(~is_loaded)),
            ):
                existing = table.read(distinct_values(df, table.partition_by))
                table.add(df.join(existing, _LINE_KEY, "left_anti"), batch_id)

    def outcomes(self) -> DataFrame:
        """Return the status of every stored line, with the main event fields for loaded lines."""
        loaded = self.events.read_or_empty().select(
            "line_id",
            F.lit(LOADED).alias("status"),
            parse_shard_date("event_date").alias("dt"),
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            extract_session_id().alias("sid"),
            "geo.city",
            "ecommerce.purchase_revenue",
            F.col("collected_traffic_source.manual_source").alias("src"),
        )
        return loaded.unionByName(
            self.quarantine.read_or_empty().select("line_id", "status"),
            allowMissingColumns=True,
        )
