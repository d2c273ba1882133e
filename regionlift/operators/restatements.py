"""Apply restatement notices, which the source issues to replace entire daily shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.sources.export import daily_shards
from regionlift.sources.tables import distinct_values


def latest_notices(notices: DataFrame) -> DataFrame:
    """Return the highest `notice_id` for each restated shard, which supersedes earlier notices."""
    return (
        daily_shards(notices)
        .groupBy("table_suffix")
        .agg(F.max("notice_id").alias("notice_id"))
    )


def announced_shards(notices: DataFrame) -> list[str]:
    return distinct_values(daily_shards(notices), "table_suffix")


def replacement_rows(restated: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the replacement rows for restated shards in the export schema. A restated shard may be empty."""
    latest_rows = restated.drop("table_suffix").join(
        latest_notices(notices), "notice_id"
    )
    return latest_rows.select(
        *(name for name in restated.columns if name != "notice_id")
    )


def restated_export(
    export: DataFrame, restated: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return the export with every restated shard replaced, without rewriting stored data."""
    unchanged = export.filter(~F.col("table_suffix").isin(announced_shards(notices)))
    return unchanged.unionByName(replacement_rows(restated, notices))
