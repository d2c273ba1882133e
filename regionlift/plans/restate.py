"""Apply upstream restatements to a stored copy of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import format_output
from regionlift.operators.events import flatten, is_purchase, purchase_revenue
from regionlift.operators.restatements import (
    announced_shards,
    latest_notices,
    replacement_rows,
)
from regionlift.runtime import materialize
from regionlift.sources.tables import PartitionedTable


def apply_restatements(
    export_table: PartitionedTable, restated: DataFrame, notices: DataFrame
) -> DataFrame:
    """Overwrite, add or clear each shard named in `notices`, and return before/after metrics for all shards."""
    export_table.require()
    shards = announced_shards(notices)
    counts_before = materialize(
        export_table.read(shards)
        .groupBy("table_suffix")
        .agg(F.count("*").alias("rows_before"))
    )
    export_table.replace_partitions(replacement_rows(restated, notices), shards)

    metrics_after = (
        flatten(export_table.read())
        .groupBy("table_suffix")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(is_purchase()).alias("purchases_after"),
            purchase_revenue().alias("revenue_after"),
        )
    )
    notices_with_counts = (
        latest_notices(notices)
        .join(counts_before, "table_suffix", "left")
        .fillna(0, ["rows_before"])
    )
    metric_columns = ["rows_after", "purchases_after", "revenue_after"]
    return format_output(
        notices_with_counts.join(metrics_after, "table_suffix", "full").fillna(
            0, metric_columns
        ),
        "table_suffix",
        "notice_id",
        F.coalesce("rows_before", "rows_after").alias("rows_before"),
        *metric_columns,
    )
