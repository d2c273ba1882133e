"""Dimensions, measures and aggregation logic for the two daily marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import AMOUNT_TYPE, format_output
from regionlift.operators.channels import with_channel
from regionlift.operators.measures import ALL, MEASURES, to_session_columns, measures
from regionlift.operators.sessions import roll_up
from regionlift.operators.territories import FOREIGN, HOME_COUNTRY, with_territory
from regionlift.runtime import materialize

# Audit columns stored with the measures: unrounded revenue, so totals are rounded only once; the session
# count including sessions without a visitor ID, to detect empty rows; and a checksum of the source events.
_AUDIT_COLUMNS = {
    "exact_revenue": (AMOUNT_TYPE, "sum(revenue)"),
    "session_rows": ("bigint", "count(*)"),
    "digest": ("bigint", "sum(digest)"),
}


@dataclass(frozen=True)
class Mart:
    """A mart of session `measures` grouped by date and `labels`, sorted by `cluster_by` in storage."""

    name: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]
    cluster_by: tuple[str, ...]
    bookkeeping: tuple[str, ...] = tuple(_AUDIT_COLUMNS)

    @property
    def columns(self) -> list[str]:
        """The public column names, excluding audit columns."""
        return ["date", *self.labels, *self.measures]

    @property
    def schema(self) -> str:
        label_fields = [f"{name} string" for name in self.labels]
        measure_fields = [
            f"{name} {'double' if name == 'revenue' else 'bigint'}"
            for name in self.measures
        ]
        audit_fields = [
            f"{name} {_AUDIT_COLUMNS[name][0]}" for name in self.bookkeeping
        ]
        return ", ".join(["date date", *label_fields, *measure_fields, *audit_fields])

    def aggregates(self) -> list[Column]:
        return list(measures(*self.measures))

    def build(self, sessions: DataFrame) -> DataFrame:
        """Build the mart from labelled sessions, without audit columns."""
        return format_output(self.stored_form(sessions).drop(*self.bookkeeping))

    def stored_form(self, sessions: DataFrame) -> DataFrame:
        """Aggregate sessions into mart rows, including audit columns."""
        grouped = sessions.groupBy(F.col("dt").alias("date"), *self.labels)
        return grouped.agg(*self.aggregates(), *_audit_aggregates(self.bookkeeping))

    def revised(
        self, stored: DataFrame, old_sessions: DataFrame, new_sessions: DataFrame
    ) -> DataFrame:
        """Incrementally update stored rows by retracting `old_sessions` and adding `new_sessions`.

        Both must contain every session for their visitors on their dates. This makes distinct user counts
        additive, because the updated and unchanged sessions have no visitors in common.
        """
        sum_cols = [
            name for name in (*self.measures, *self.bookkeeping) if name != "revenue"
        ]
        retractions = self.stored_form(old_sessions).withColumns(
            {name: -F.col(name) for name in sum_cols}
        )
        combined = stored.unionByName(retractions).unionByName(
            self.stored_form(new_sessions)
        )
        totals = combined.groupBy("date", *self.labels).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals.filter("session_rows > 0").withColumn(
            "revenue", F.round("exact_revenue", 2)
        )

    def traffic(self, stored: DataFrame) -> DataFrame:
        """Convert stored rows to session columns, so reports on additive measures can use them instead of sessions."""
        df = to_session_columns(
            stored.drop("users").withColumn("revenue", F.col("exact_revenue"))
        )
        if "country" in self.labels:
            return df
        return df.withColumn(
            "country", F.when(F.col("tv_region") != FOREIGN, HOME_COUNTRY)
        )


def _audit_aggregates(names: Iterable[str]) -> list[Column]:
    return [F.expr(_AUDIT_COLUMNS[name][1]).alias(name) for name in names]


LOCATION_MART = Mart(
    "geo_daily",
    ("country", "region", "city", "tv_region"),
    MEASURES,
    ("tv_region", "city"),
)
CHANNEL_MART = Mart(
    "geo_channel_daily",
    ("tv_region", "channel"),
    tuple(name for name in MEASURES if name != "new_users"),
    ("tv_region", "channel"),
)
MARTS = (LOCATION_MART, CHANNEL_MART)


def label_sessions(sessions: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Add each session's `tv_region` and `channel`."""
    return with_channel(with_territory(sessions, territory_map))


def build_labelled_sessions(events: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Aggregate flat events into sessions with a territory and channel, the input to both marts and most reports."""
    return label_sessions(roll_up(events), territory_map)


def build_marts_separately(
    sessions: DataFrame, marts: Sequence[Mart]
) -> dict[Mart, DataFrame]:
    """Build several marts with audit columns. Each scans `sessions` separately, so materialize it first."""
    return {mart: mart.stored_form(sessions) for mart in marts}


def build_marts_single_pass(
    sessions: DataFrame, marts: Sequence[Mart]
) -> dict[Mart, DataFrame]:
    """Build several marts of standard measures, with audit columns, in a single pass over `sessions`."""
    labels = _get_label_columns(marts)
    grouping_sets = [["date", *mart.labels] for mart in marts]
    grouped = sessions.withColumnRenamed("dt", "date").groupingSets(
        grouping_sets, "date", *labels
    )
    aggregated = materialize(
        grouped.agg(*measures(*MEASURES), *_audit_aggregates(_AUDIT_COLUMNS))
    )

    def select_mart_rows(mart: Mart) -> DataFrame:
        # Session labels are never null, so a null means the label is not in the row's grouping set.
        in_grouping_set = reduce(
            and_, (F.col(name).isNotNull() == (name in mart.labels) for name in labels)
        )
        return aggregated.filter(in_grouping_set).selectExpr(
            *mart.columns, *mart.bookkeeping
        )

    return {mart: select_mart_rows(mart) for mart in marts}


def _get_label_columns(marts: Sequence[Mart]) -> list[str]:
    return list(dict.fromkeys(name for mart in marts for name in mart.labels))


def union_marts(mart_dfs: Mapping[Mart, DataFrame]) -> DataFrame:
    """Union several stored marts, filling missing labels with `(all)` and missing measures with null."""
    labels = _get_label_columns(MARTS)

    def align_schema(mart: Mart, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(mart.name).alias("mart"),
            "date",
            *(
                name if name in mart.labels else F.lit(ALL).alias(name)
                for name in labels
            ),
            *(
                (
                    name
                    if name in mart.measures
                    else F.lit(None).cast("bigint").alias(name)
                )
                for name in MEASURES
            ),
        )

    return reduce(
        DataFrame.unionByName, (align_schema(mart, df) for mart, df in mart_dfs.items())
    )
