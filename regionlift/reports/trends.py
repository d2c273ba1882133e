"""Time series of the measures, with prior-period comparisons and campaign flight overlays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import (
    GRAINS,
    WEEKDAY_ALIGNED_YEAR_DAYS,
    Period,
    buckets,
)
from regionlift.functions.numbers import growth_rate, format_output
from regionlift.operators.calendar import explode_period_dates, fill_calendar
from regionlift.operators.flights import explode_flight_years
from regionlift.operators.measures import (
    MEASURES,
    RATES,
    sum_additive_measure,
    daily_totals,
    aggregate_traffic_measure,
    summarise,
    with_rates,
)
from regionlift.operators.territories import filter_home_country, is_home
from regionlift.runtime import materialize

DIMENSIONS = ("tv_region", "nation")
METRICS = (*MEASURES, *RATES)
_FIGURES = ("sessions", "revenue")


def build_time_series(
    sessions: DataFrame, dimension: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate all measures by grain, bucket and `dimension`, counting distinct users in each bucket."""
    return summarise(
        sessions.select("*", buckets("dt", grains)),
        ["grain", "bucket", dimension],
        MEASURES,
    )


def by_territory(sessions: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return time series per territory, including foreign and unmapped traffic."""
    return format_output(build_time_series(sessions, "tv_region", grains))


def by_nation(sessions: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return time series per home nation, using the session's region because a territory may span two nations."""
    return format_output(
        with_rates(
            build_time_series(
                filter_home_country(sessions).withColumnRenamed("region", "nation"),
                "nation",
                grains,
            )
        )
    )


def year_on_year(sessions: DataFrame) -> DataFrame:
    """Compare each territory's series with the prior year: 52 weeks back for days and weeks, otherwise 12 months."""
    key_cols = ["grain", "bucket", "tv_region"]
    bucketed = daily_totals(sessions, "tv_region").select("*", buckets("date"))
    current = materialize(
        bucketed.groupBy(*key_cols).agg(
            *(sum_additive_measure(name).alias(name) for name in _FIGURES)
        )
    )
    prior = current.withColumnsRenamed(
        {name: f"prior_{name}" for name in ("bucket", *_FIGURES)}
    )
    prior_bucket = F.when(
        F.col("grain") == "month", F.add_months("bucket", -12)
    ).otherwise(F.date_sub("bucket", WEEKDAY_ALIGNED_YEAR_DAYS))
    with_prior_bucket = current.withColumn("prior_bucket", prior_bucket)
    paired = with_prior_bucket.join(
        prior, ["grain", "prior_bucket", "tv_region"], "left"
    )
    return format_output(
        paired,
        *key_cols,
        *_FIGURES,
        "prior_bucket",
        *(f"prior_{name}" for name in _FIGURES),
        *(
            growth_rate(name, f"prior_{name}").alias(f"{name}_growth")
            for name in _FIGURES
        ),
    )


def overlay_periods(
    sessions: DataFrame,
    current: Period,
    comparison: Period,
    measure_names: Sequence[str],
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate each measure per territory and bucket of `current`, with its `prior_` value from `comparison`.

    Comparison dates are shifted onto the current period before bucketing, so that a partial first
    or last bucket is compared with the same number of prior days.
    """
    if comparison.days != current.days:
        raise ValueError("A period can only be compared with an equally long one.")
    lags = F.explode(
        F.create_map(
            F.lit(False),
            F.lit(0),
            F.lit(True),
            F.lit((current.start - comparison.start).days),
        )
    )
    shifted = sessions.select("*", lags.alias("is_prior", "lag")).withColumn(
        "date", F.date_add("dt", "lag")
    )
    aligned = shifted.filter(current.holds("date")).select("*", buckets("date", grains))
    return aligned.groupBy("grain", "bucket", "tv_region").agg(
        *(
            aggregate_traffic_measure(sessions, name, ~F.col("is_prior")).alias(name)
            for name in measure_names
        ),
        *(
            aggregate_traffic_measure(sessions, name, F.col("is_prior")).alias(
                f"prior_{name}"
            )
            for name in measure_names
        ),
    )


def compared_series(
    sessions: DataFrame, current: Period, comparison: Period, metric: str
) -> DataFrame:
    """Compare one measure's daily, weekly and monthly series per territory with a period of equal length."""
    paired = overlay_periods(sessions, current, comparison, [metric])
    return format_output(
        paired.withColumn(f"{metric}_growth", growth_rate(metric, f"prior_{metric}"))
    )


def compare_metrics_by_dimension(
    traffic: DataFrame,
    current: Period,
    comparisons: Mapping[str, Period],
    dimensions: Sequence[str] = DIMENSIONS,
    grains: Sequence[str] = GRAINS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return each bucket's `value` and `prior_value` for the given metrics, per territory or nation.

    A label with a session in `current` or in a comparison gets a row for every bucket of that comparison.
    The current period is aggregated once, regardless of the number of equal-length comparisons.
    """
    lags = {"": 0} | {
        name: (current.start - period.start).days
        for name, period in comparisons.items()
    }
    exploded_lags = F.explode(
        F.map_from_arrays(F.lit(list(lags)), F.lit(list(lags.values())))
    ).alias("side", "lag")
    shifted = (
        traffic.select("*", exploded_lags)
        .withColumn("date", F.date_add("dt", "lag"))
        .filter(current.holds("date"))
    )
    labels = {
        "tv_region": F.col("tv_region"),
        "nation": F.when(is_home(), F.col("region")),
    }
    exploded_labels = F.explode(
        F.map_from_arrays(
            F.lit(list(dimensions)), F.array(*(labels[name] for name in dimensions))
        )
    )
    labelled = shifted.select("*", exploded_labels.alias("dimension", "label")).dropna(
        subset="label"
    )

    key_cols = ["dimension", "label", "grain", "bucket"]
    required_measures = list(
        dict.fromkeys(
            measure for name in metrics for measure in RATES.get(name, [name])
        )
    )
    totals = materialize(
        summarise(
            labelled.select("*", buckets("date", grains)),
            ["side", *key_cols],
            required_measures,
        )
    )
    is_current = F.col("side") == ""
    comparison_name = F.explode(
        F.when(is_current, F.lit(list(comparisons))).otherwise(F.array("side"))
    )
    observed = with_rates(
        totals, [name for name in metrics if name in RATES]
    ).withColumn("comparison", comparison_name)
    date_spine = (
        observed.select("comparison", "dimension", "label")
        .distinct()
        .withColumn("date", explode_period_dates(current))
    )
    gap_filled = observed.unionByName(
        date_spine.select("*", buckets("date", grains)), allowMissingColumns=True
    )

    def build_metric_struct(name: str) -> Column:
        def get_value(condition: Column) -> Column:
            value = F.max(F.when(condition, F.col(name))).cast("double")
            return value if name in RATES else F.coalesce(value, F.lit(0.0))

        value_cols = get_value(is_current).alias("value"), get_value(~is_current).alias(
            "prior_value"
        )
        return F.struct(F.lit(name).alias("metric"), *value_cols)

    paired = gap_filled.groupBy("comparison", *key_cols).agg(
        F.array(*map(build_metric_struct, metrics)).alias("values")
    )
    return paired.select("comparison", *key_cols, F.inline("values"))


def period_on_period(sessions: DataFrame, current: Period) -> DataFrame:
    """Compare each day of a period with the matching day of the previous period, adding running session totals."""
    paired = overlay_periods(
        filter_home_country(sessions), current, current.previous(), _FIGURES, ["day"]
    )
    daily = materialize(paired.withColumnRenamed("bucket", "date"))
    measure_names = [*_FIGURES, *(f"prior_{name}" for name in _FIGURES)]
    gap_filled = fill_calendar(
        daily, daily.select("tv_region").distinct(), current, measure_names
    )
    running_window = Window.partitionBy("tv_region").orderBy("date")
    count_cols = ("sessions", "prior_sessions")
    running_totals = gap_filled.withColumns(
        {f"{name}_to_date": F.sum(name).over(running_window) for name in count_cols}
    )
    return format_output(
        running_totals,
        "tv_region",
        "date",
        F.date_sub("date", current.days).alias("prior_date"),
        *measure_names,
        "sessions_to_date",
        "prior_sessions_to_date",
        growth_rate("sessions_to_date", "prior_sessions_to_date").alias(
            "growth_to_date"
        ),
    )


def with_flights(
    sessions: DataFrame, flights: DataFrame, measure_names: Sequence[str] = _FIGURES
) -> DataFrame:
    """Return each home territory's daily measures, with counts of flights running that day and airing there."""
    daily = summarise(
        filter_home_country(sessions),
        [F.col("dt").alias("date"), "tv_region"],
        measure_names,
    )
    is_running = (F.year("date") == F.col("year")) & F.col("date").between(
        F.col("start_date"), F.col("end_date")
    )
    is_airing = F.array_contains("test_arm", F.col("tv_region"))
    enriched = (
        daily.join(explode_flight_years(flights), is_running, "left")
        .groupBy(*daily.columns)
        .agg(
            F.count("flight_id").cast("int").alias("running_flights"),
            F.count_if(is_airing).cast("int").alias("airing_flights"),
            F.min(F.when(is_airing, F.struct("start_date", "flight_id")))[
                "flight_id"
            ].alias("first_flight_id"),
        )
    )
    return format_output(
        enriched,
        "date",
        "tv_region",
        *measure_names,
        "running_flights",
        "airing_flights",
        (F.col("airing_flights") > 0).alias("on_air"),
        "first_flight_id",
    )
