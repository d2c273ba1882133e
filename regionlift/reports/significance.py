"""Significance tests, confidence intervals and robustness checks for a flight's session uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.functions.numbers import (
    INTEGER_DECIMAL_TYPE,
    fraction_at_least,
    safe_divide,
)
from regionlift.operators.combinations import combinations
from regionlift.operators.flights import (
    BASELINE,
    BASELINE_DAYS,
    FLIGHT,
    TEST,
    build_arm_phases,
    comparison_cells,
    join_to_phases,
    in_arm,
    valid_flights,
)
from regionlift.operators.sessions import filter_known_visitors
from regionlift.reports.campaigns import arm_traffic, compare_arms, member_totals

# Critical z-score for a two-sided 95% confidence interval.
Z_95 = 1.96
# Additional standard errors by which a true effect must exceed the critical value for 80% power.
Z_POWER_80 = 0.84


def placebo_test(daily: DataFrame, flights: DataFrame) -> DataFrame:
    """Run an exact permutation test on each flight's uplift.

    The p-value is the share of all test/control splits with the same arm sizes whose uplift is at least
    the observed one. Uplifts are compared as exact fractions so that ties count.
    """
    territory_totals = F.struct(BASELINE, FLIGHT)
    pools = (
        member_totals(daily, flights)
        .groupBy("flight_id")
        .agg(
            F.sort_array(F.collect_list(territory_totals)).alias("pool"),
            F.collect_list(F.when(in_arm(TEST), territory_totals)).alias("real"),
        )
    )
    observed = _with_ratio(pools.withColumn("size", F.size("real")), "real").drop(
        "real"
    )
    splits = _with_ratio(combinations(observed, "pool", "size"), "chosen")

    numerator, denominator, observed_numerator, observed_denominator = map(
        F.col, ("chosen_top", "chosen_bottom", "real_top", "real_bottom")
    )
    split_counts = splits.groupBy("flight_id", "real_top", "real_bottom").agg(
        F.count(denominator).alias("splits"),
        F.count_if(
            fraction_at_least(
                numerator, denominator, observed_numerator, observed_denominator
            )
        ).alias("as_high"),
    )
    extreme_count = F.when(observed_denominator.isNotNull(), F.col("as_high"))
    return split_counts.select(
        "flight_id",
        (safe_divide(observed_numerator, observed_denominator) - 1).alias("uplift"),
        "splits",
        extreme_count.alias("as_high"),
        safe_divide(extreme_count, "splits").alias("p_value"),
    )


def _with_ratio(df: DataFrame, arm_col: str) -> DataFrame:
    """Add actual/expected as numerator `<arm_col>_top` and denominator `<arm_col>_bottom` (null if undefined)."""

    def sum_sessions(array_col: str, phase: str) -> Column:
        return F.aggregate(
            F.col(array_col)[phase],
            F.lit(0).cast("long"),
            lambda acc, value: acc + value,
        )

    cells = df.withColumns(
        {f"_{phase}": sum_sessions(arm_col, phase) for phase in (BASELINE, FLIGHT)}
    ).withColumns(
        {
            f"_other_{phase}": sum_sessions("pool", phase) - F.col(f"_{phase}")
            for phase in (BASELINE, FLIGHT)
        }
    )
    numerator = F.col("_flight").cast(INTEGER_DECIMAL_TYPE) * F.col("_other_baseline")
    denominator = F.col("_baseline").cast(INTEGER_DECIMAL_TYPE) * F.col("_other_flight")
    is_defined = (denominator > 0) & (F.col("_other_baseline") > 0)
    return cells.select(
        *df.columns,
        numerator.alias(f"{arm_col}_top"),
        F.when(is_defined, denominator).alias(f"{arm_col}_bottom"),
    )


def uplift_interval(
    sessions: DataFrame, flights: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute a confidence interval for each flight's uplift, treating visitors as the independent units.

    The standard error of the log ratio comes from each visitor's influence on the four totals (the delta
    method), so a frequent visitor counts as one large observation rather than many small ones.
    """
    cells = comparison_cells()
    phase_sessions = join_to_phases(
        build_arm_phases(flights),
        filter_known_visitors(sessions).withColumnRenamed("dt", "date"),
        "inner",
    )
    visitor_counts = phase_sessions.groupBy("flight_id", "user_pseudo_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in cells.items())
    )
    # Visitors with equal counts have equal influence, so grouping them leaves few rows per flight.
    visitor_groups = visitor_counts.groupBy("flight_id", *cells).agg(
        F.count("*").alias("users")
    )
    flight_window = Window.partitionBy("flight_id")
    totals = visitor_groups.withColumns(
        {
            f"all_{name}": F.sum(F.col(name) * F.col("users")).over(flight_window)
            for name in cells
        }
    )

    shares = {name: safe_divide(name, f"all_{name}") for name in cells}
    influence = (shares["test_flight"] - shares["test_base"]) - (
        shares["control_flight"] - shares["control_base"]
    )
    std_errors = totals.groupBy("flight_id", *(f"all_{name}" for name in cells)).agg(
        F.sum("users").alias("users"),
        F.sqrt(F.sum(F.col("users") * influence * influence)).alias("std_error"),
    )
    ratio = F.when(
        F.col("std_error").isNotNull(),
        safe_divide("all_test_flight", "all_test_base")
        * safe_divide("all_control_base", "all_control_flight"),
    )
    return (
        valid_flights(flights)
        .select("flight_id")
        .join(std_errors, "flight_id", "left")
        .fillna(0, ["users"])
        .select(
            "flight_id",
            "users",
            (ratio - 1).alias("uplift"),
            "std_error",
            (ratio * F.exp(-z * F.col("std_error")) - 1).alias("uplift_low"),
            (ratio * F.exp(z * F.col("std_error")) - 1).alias("uplift_high"),
        )
    )


def backtest(
    daily: DataFrame, flights: DataFrame, history: Period | None, weeks: int = 26
) -> DataFrame:
    """Measure the uplift between each flight's arms in periods before the flight ran.

    The flight and its baseline are shifted back by whole weeks to the latest `weeks` periods that end
    before the actual start, skipping any that `history` does not cover. `bias` and `noise` are the mean
    and standard deviation of the trial uplifts, including any effects of other flights. `detectable_uplift`
    is the minimum detectable effect at 80% power given that noise.
    """
    min_weeks_back = F.floor(F.datediff("end_date", "start_date") / 7).cast("int") + 1
    trials = build_arm_phases(flights).withColumn(
        "weeks_back", F.explode(F.sequence(min_weeks_back, min_weeks_back + weeks - 1))
    )
    shift_days = 7 * F.col("weeks_back")
    is_covered = F.lit(False)
    if history is not None:
        trial_start = F.date_sub("start_date", shift_days + BASELINE_DAYS)
        trial_end = F.date_sub("end_date", shift_days)
        is_covered = (trial_start >= history.start) & (trial_end <= history.end)

    shifted = trials.filter(is_covered).withColumns(
        {name: F.date_sub(name, shift_days) for name in ("first_day", "last_day")}
    )
    trial_stats = (
        compare_arms(join_to_phases(shifted, daily, "inner"), ["weeks_back"])
        .groupBy("flight_id")
        .agg(
            F.count("uplift").alias("trials"),
            F.avg("uplift").alias("bias"),
            F.stddev_samp("uplift").alias("noise"),
        )
    )
    flight_stats = (
        valid_flights(flights)
        .select("flight_id")
        .join(trial_stats, "flight_id", "left")
        .fillna(0, ["trials"])
    )
    return flight_stats.withColumn(
        "detectable_uplift", (Z_95 + Z_POWER_80) * F.col("noise")
    )


def uplift_excluding_visitors(
    sessions: DataFrame, flights: DataFrame, excluded_visitors: DataFrame
) -> DataFrame:
    """Compute each flight's session uplift for `all` traffic and for `ordinary` traffic without `excluded_visitors`.

    A large gap between the two means that the result is driven by a few bots or shared browsers.
    """
    exclusion_flags = excluded_visitors.select(
        "user_pseudo_id", F.lit(True).alias("left_out")
    )
    session_counts = (
        filter_known_visitors(sessions)
        .join(exclusion_flags, "user_pseudo_id", "left")
        .groupBy("dt", "tv_region")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("left_out").isNull()).alias("ordinary"),
        )
    )
    daily = arm_traffic(session_counts.withColumnRenamed("dt", "date"), flights)
    unpivoted = daily.unpivot(
        ["flight_id", "arm", "phase"], ["all", "ordinary"], "traffic", "sessions"
    )
    return compare_arms(unpivoted, ["traffic"])
