"""Data quality checks on the raw export: row-level issues, date gaps, late arrivals and event parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import truncate_date, parse_shard_date
from regionlift.functions.numbers import format_output, safe_divide
from regionlift.functions.params import ENGAGED_KEY, SESSION_ID_KEY, param_is_repeated
from regionlift.operators.arrivals import REFRESH_DAYS, arrival_delay_days
from regionlift.operators.calendar import explode_period_dates, span
from regionlift.operators.events import (
    NOT_SET,
    content_fingerprint,
    is_purchase,
    purchase_revenue,
    extract_session_id,
)
from regionlift.operators.shares import with_group_totals
from regionlift.runtime import materialize
from regionlift.sources.export import is_intraday


def count_issues_per_shard(export: DataFrame) -> DataFrame:
    """Count the rows with each issue that affects session data, per shard, including intraday shards."""
    checks = {
        "no_user": F.col("user_pseudo_id").isNull(),
        "no_sid": extract_session_id().isNull(),
        "no_timestamp": F.col("event_timestamp").isNull(),
        "repeated_keys": param_is_repeated(SESSION_ID_KEY)
        | param_is_repeated(ENGAGED_KEY),
        "no_city": F.coalesce("geo.city", F.lit("")).isin("", NOT_SET),
        "purchases_without_amount": is_purchase()
        & F.col("ecommerce.purchase_revenue").isNull(),
    }
    flagged = export.select(
        "table_suffix",
        content_fingerprint(export).alias("content"),
        *(condition.alias(name) for name, condition in checks.items()),
    )
    return flagged.groupBy("table_suffix").agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_distinct("content")).alias("repeated_rows"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def calendar_gaps(export: DataFrame) -> DataFrame:
    """List every date in the export's date range with the shard types available for it."""
    counts = export.groupBy("event_date").agg(
        F.count_if(~is_intraday()).alias("daily_rows"),
        F.count_if(is_intraday()).alias("intraday_rows"),
    )
    counts_by_date = materialize(
        counts.select(
            parse_shard_date("event_date").alias("date"), "daily_rows", "intraday_rows"
        )
    )
    date_spine = export.sparkSession.range(1).select(
        explode_period_dates(span(counts_by_date, "date")).alias("date")
    )
    days = date_spine.join(counts_by_date, "date", "left").fillna(0)

    has_daily = F.col("daily_rows") > 0
    has_intraday = F.col("intraday_rows") > 0
    status = (
        F.when(has_daily & has_intraday, "both")
        .when(has_daily, "daily")
        .when(has_intraday, "intraday_only")
        .otherwise("missing")
    )
    return days.withColumns(
        {
            "status": status,
            "intraday_coverage": F.when(
                has_intraday, safe_divide("intraday_rows", "daily_rows")
            ),
            "last_daily_date": F.max(F.when(has_daily, F.col("date"))).over(
                Window.orderBy("date")
            ),
        }
    )


def arrival_delays(events: DataFrame, refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """Count events per month by days until a run can read them, flagging delays beyond the refresh window."""
    delays = events.groupBy(
        truncate_date("month", "dt").alias("month"),
        arrival_delay_days("dt").alias("wait_days"),
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(is_purchase()).alias("purchases"),
        purchase_revenue().alias("revenue"),
    )
    month_window = Window.partitionBy("month")
    cumulative_share = safe_divide(
        F.sum("n_events").over(month_window.orderBy("wait_days")),
        F.sum("n_events").over(month_window),
    )
    return format_output(
        delays.withColumns(
            {
                "landed_share": cumulative_share,
                "missed": F.col("wait_days") > refresh_days,
            }
        )
    )


def sessionless_events(events: DataFrame) -> DataFrame:
    """Return daily totals of events, purchases and revenue excluded from the marts for lack of a session ID."""
    is_dropped = F.col("sid").isNull()
    daily = events.groupBy("dt").agg(
        F.count_if(~is_dropped).alias("kept"),
        F.count_if(is_dropped).alias("dropped"),
        F.count_if(~is_dropped & F.col("user_pseudo_id").isNull()).alias(
            "kept_without_user"
        ),
        F.count_if(is_dropped & is_purchase()).alias("dropped_purchases"),
        purchase_revenue(is_dropped).alias("dropped_revenue"),
    )
    return format_output(daily)


def parameter_profile(export: DataFrame) -> DataFrame:
    """Profile the frequency and value types of each parameter key, per event name."""
    entries = export.select(
        "event_name",
        F.col("event_params.key").alias("keys"),
        F.posexplode_outer("event_params").alias("index", "entry"),
    )
    key = F.col("entry.key")
    index = F.coalesce("index", F.lit(0))

    def has_value(*fields: str) -> Column:
        return F.coalesce(*(f"entry.value.{field}" for field in fields)).isNotNull()

    has_string = has_value("string_value")
    has_int = has_value("int_value")
    has_float = has_value("float_value", "double_value")
    # Every event has exactly one row with index 0, even with no parameters, so the same pass also counts events.
    profile = entries.groupBy("event_name", key.alias("param_key")).agg(
        F.count("*").alias("entries"),
        F.count_if(F.array_position("keys", key) == index + 1).alias("n_events"),
        F.count_if(index == 0).alias("leading"),
        F.count_if(has_string).alias("text_values"),
        F.count_if(has_int).alias("int_values"),
        F.count_if(has_float).alias("real_values"),
        F.count_if(~(has_string | has_int | has_float)).alias("no_values"),
        F.max(F.length("entry.value.string_value")).alias("longest_text"),
    )
    with_totals = with_group_totals(
        materialize(profile), ["event_name"], {"all_events": "leading"}
    )
    return with_totals.dropna(subset="param_key").select(
        "event_name",
        "param_key",
        "entries",
        "n_events",
        safe_divide("n_events", "all_events").alias("coverage"),
        "text_values",
        "int_values",
        "real_values",
        "no_values",
        "longest_text",
    )
