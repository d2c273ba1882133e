"""Test-versus-control analysis of campaign flights.

The counterfactual assumes that, without the flight, the test arm would have changed from its baseline
at the same rate as the control arm. That gives the `expected` volume; `incremental` is actual minus
expected, and `uplift` is incremental relative to expected. Each flight is evaluated independently,
and days without data count as 0.

`daily` is a table of additive measures with one row per `date` and `tv_region`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.functions.numbers import (
    growth_rate,
    format_output,
    safe_divide,
    rounded_total,
    total,
)
from regionlift.operators.channels import CHANNELS, HALO_CHANNELS
from regionlift.operators.flights import (
    BASELINE,
    BASELINE_DAYS,
    CARRYOVER,
    CONTROL,
    FLIGHT,
    TEST,
    VALID,
    get_on_air_territories,
    explode_arm_members,
    build_arm_phases,
    comparison_cells,
    explode_phase_dates,
    join_to_phases,
    in_arm,
    with_validation_status,
)
from regionlift.operators.measures import ADDITIVE, sum_additive_measure
from regionlift.operators.sessions import filter_known_visitors
from regionlift.operators.territories import (
    mapped_territories,
    filter_positive_households,
)

HALO = "Halo"
CARRYOVER_DAYS = (7, 14, 28)


def validate_flights(flights: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Return each flight's validation status, with counts of unknown territories and on-air controls."""
    validated = with_validation_status(flights)
    territories = validated.select(
        "flight_id",
        F.explode(F.array_union("test_arm", "control_arm")).alias("tv_region"),
    )
    unknown = territories.join(
        mapped_territories(territory_map), "tv_region", "left_anti"
    )
    controls = explode_arm_members(flights).filter(in_arm(CONTROL))
    contaminated = controls.join(
        get_on_air_territories(flights, BASELINE_DAYS),
        ["flight_id", "tv_region"],
        "left_semi",
    )

    def count_per_flight(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("flight_id").agg(F.count("*").cast("int").alias(name))

    results = validated.join(
        count_per_flight(unknown, "unknown_names"), "flight_id", "left"
    ).join(count_per_flight(contaminated, "spoiled_controls"), "flight_id", "left")
    is_valid = F.col("status") == VALID
    return results.fillna(0, ["unknown_names", "spoiled_controls"]).select(
        "flight_id",
        "status",
        F.size("test_arm").alias("test_size"),
        F.size("control_arm").alias("control_size"),
        "unknown_names",
        F.when(is_valid, F.datediff("end_date", "start_date") + 1).alias("days"),
        F.when(is_valid, F.col("spoiled_controls")).alias("spoiled_controls"),
    )


def arm_traffic(
    daily: DataFrame, flights: DataFrame, before: int = BASELINE_DAYS, after: int = 0
) -> DataFrame:
    """Join each territory's daily measures to `build_arm_phases`. A phase with no data gets a row of null measures."""
    return join_to_phases(build_arm_phases(flights, before, after), daily)


def member_totals(daily: DataFrame, flights: DataFrame) -> DataFrame:
    """Return `baseline` and `flight` session totals per flight, arm and territory."""
    phase_totals = (
        sum_additive_measure("sessions", F.col("phase") == phase).alias(phase)
        for phase in (BASELINE, FLIGHT)
    )
    return (
        arm_traffic(daily, flights)
        .groupBy("flight_id", "arm", "tv_region")
        .agg(*phase_totals)
    )


def with_uplift(
    cells: DataFrame, test_col: str = "test_flight", control_col: str = "control_flight"
) -> DataFrame:
    """Add `expected`, `incremental` and `uplift` to rows with both arms' baseline and post-baseline totals."""
    expected = safe_divide(
        F.col("test_base").cast("double") * F.col(control_col), "control_base"
    )
    return cells.withColumn("expected", expected).withColumns(
        {
            "incremental": F.col(test_col) - F.col("expected"),
            "uplift": growth_rate(test_col, "expected"),
        }
    )


def compare_arms(
    traffic: DataFrame, by: Sequence[str] = (), figure: str = "sessions"
) -> DataFrame:
    """Sum the `figure` column of `arm_traffic` rows by arm and phase, and compute uplift per flight and `by`."""
    cell_totals = (
        total(F.when(condition, F.col(figure))).alias(name)
        for name, condition in comparison_cells().items()
    )
    return with_uplift(traffic.groupBy("flight_id", *by).agg(*cell_totals))


def uplift(
    daily: DataFrame, flights: DataFrame, metrics: Sequence[str] = ADDITIVE
) -> DataFrame:
    """Compute uplift and incremental volume per valid flight and metric."""
    unpivoted = _unpivot_metrics(arm_traffic(daily, flights), metrics)
    cells = unpivoted.groupBy("flight_id", "metric").agg(
        *(
            _sum_cell_values(condition).alias(name)
            for name, condition in comparison_cells().items()
        )
    )
    return format_output(with_uplift(cells))


def indexed_series(
    daily: DataFrame,
    flights: DataFrame,
    metrics: Sequence[str] = ("sessions", "revenue"),
    after: int = 14,
) -> DataFrame:
    """Return each arm's daily metrics around its flight, indexed so that the arm's baseline daily mean is 100."""
    traffic = explode_phase_dates(build_arm_phases(flights, after=after)).join(
        daily, ["tv_region", "date"], "left"
    )
    arm_totals = traffic.groupBy("flight_id", "arm", "date", "phase").agg(
        *(sum_additive_measure(name).alias(name) for name in metrics)
    )

    def index_to_baseline(name: str) -> Column:
        arm_window = Window.partitionBy("flight_id", "arm")
        baseline_total = F.sum(F.when(F.col("phase") == BASELINE, F.col(name))).over(
            arm_window
        )
        return 100 * BASELINE_DAYS * safe_divide(name, baseline_total)

    return format_output(
        arm_totals.withColumns(
            {f"{name}_index": index_to_baseline(name) for name in metrics}
        )
    )


def carryover(
    daily: DataFrame,
    flights: DataFrame,
    history: Period | None,
    metrics: Sequence[str] = ("sessions", "transactions", "revenue"),
    horizons: Sequence[int] = CARRYOVER_DAYS,
) -> DataFrame:
    """Compute post-flight uplift for each horizon; `complete` is true if `history` covers the whole horizon."""
    unpivoted = _unpivot_metrics(
        arm_traffic(daily, flights, after=max(horizons)), metrics
    )
    by_horizon = unpivoted.withColumn("days_after", F.explode(F.lit(list(horizons))))
    by_horizon = by_horizon.withColumn("last_day", F.date_add("end_date", "days_after"))
    in_horizon = F.col("date") <= F.col("last_day")
    cells = by_horizon.groupBy("flight_id", "metric", "days_after", "last_day").agg(
        *(
            _sum_cell_values(in_arm(arm, BASELINE)).alias(f"{arm}_base")
            for arm in (TEST, CONTROL)
        ),
        *(
            _sum_cell_values(in_arm(arm, CARRYOVER) & in_horizon).alias(f"{arm}_after")
            for arm in (TEST, CONTROL)
        ),
    )
    is_complete = F.lit(False) if history is None else F.col("last_day") <= history.end
    results = with_uplift(cells, "test_after", "control_after").withColumn(
        "complete", is_complete
    )
    return format_output(results.drop("last_day", "test_base", "control_base"))


def uplift_by_channel(daily_by_channel: DataFrame, flights: DataFrame) -> DataFrame:
    """Session uplift per flight in each channel, and in Direct and Organic Search together as `Halo`."""
    channel = F.col("channel")
    channel_groups = F.when(
        channel.isin(*HALO_CHANNELS), F.array(channel, F.lit(HALO))
    ).otherwise(F.array(channel))
    daily = daily_by_channel.withColumn("channel", F.explode(channel_groups))
    phases = build_arm_phases(flights).withColumn(
        "channel", F.explode(F.lit([*CHANNELS, HALO]))
    )
    return compare_arms(
        join_to_phases(phases, daily, on=["tv_region", "channel"]), ["channel"]
    )


def uplift_by_segment(daily_by_segment: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute session uplift per flight for each `dimension` and `segment` with sessions in either arm."""
    return compare_arms(
        join_to_phases(build_arm_phases(flights), daily_by_segment, "inner"),
        ["dimension", "segment"],
    )


def uplift_by_territory(
    daily: DataFrame, flights: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute each test territory's uplift and incremental sessions per 1,000 households against the whole control arm."""

    def sum_control_sessions(phase: str) -> Column:
        return F.sum(F.when(in_arm(CONTROL), F.col(phase))).over(
            Window.partitionBy("flight_id")
        )

    cells = member_totals(daily, flights).withColumns(
        {
            "control_base": sum_control_sessions(BASELINE),
            "control_flight": sum_control_sessions(FLIGHT),
        }
    )
    test_uplift = with_uplift(
        cells.filter(in_arm(TEST)).withColumnsRenamed(
            {BASELINE: "test_base", FLIGHT: "test_flight"}
        )
    )
    return test_uplift.join(
        filter_positive_households(households), "tv_region", "left"
    ).select(
        "flight_id",
        "tv_region",
        "test_base",
        "test_flight",
        "expected",
        "incremental",
        "uplift",
        (1000 * safe_divide("incremental", "households")).alias("incremental_per_1k"),
    )


def new_visitor_value(
    sessions: DataFrame, flights: DataFrame, follow_up_days: int = 60
) -> DataFrame:
    """Summarise the follow-up activity, in any territory, of visitors acquired in each arm and phase."""
    metrics = ("acquired", "returned", "buyers", "revenue")
    cohorts = arm_traffic(_build_cohorts(sessions, follow_up_days), flights)
    totals = cohorts.groupBy("flight_id", "arm", "phase").agg(
        *(sum_additive_measure(name).alias(name) for name in metrics)
    )
    return format_output(
        totals.withColumn("revenue_per_user", safe_divide("revenue", "acquired"))
    )


def _build_cohorts(sessions: DataFrame, follow_up_days: int) -> DataFrame:
    """Aggregate new visitors' follow-up activity by the date and territory of their first visit."""
    first_visit = F.when(
        F.col("is_new_user") == 1,
        F.struct(F.col("dt").alias("date"), "session_id", "tv_region"),
    )
    visitor_days = (
        filter_known_visitors(sessions)
        .groupBy("user_pseudo_id", "dt")
        .agg(
            F.min(first_visit).alias("first_visit"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Each visitor has at most one row per day here, so window partitions stay small even for bots.
    acquired = visitor_days.withColumn(
        "first_visit", F.min("first_visit").over(Window.partitionBy("user_pseudo_id"))
    )
    follow_up = acquired.withColumn("age", F.datediff("dt", "first_visit.date")).filter(
        F.col("age").between(0, follow_up_days - 1)
    )
    visitors = follow_up.groupBy("user_pseudo_id", "first_visit").agg(
        F.max("age").alias("age"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        visitors.select("first_visit.*", "age", "transactions", "revenue")
        .groupBy("tv_region", "date")
        .agg(
            F.count("*").alias("acquired"),
            F.count_if(F.col("age") > 0).alias("returned"),
            F.count_if(F.col("transactions") > 0).alias("buyers"),
            total("revenue").alias("revenue"),
        )
    )


def _unpivot_metrics(traffic: DataFrame, metrics: Sequence[str]) -> DataFrame:
    if not set(metrics) <= set(ADDITIVE):
        raise ValueError(
            f"Uplift needs measures that add up over days: {', '.join(ADDITIVE)}."
        )
    return traffic.unpivot(
        ["flight_id", "end_date", "arm", "phase", "date"],
        list(metrics),
        "metric",
        "value",
    )


def _sum_cell_values(condition: Column) -> Column:
    return rounded_total(F.when(condition, F.col("value")))
