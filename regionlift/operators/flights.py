"""Validate campaign flights and expand them into arms, phases, dates and territories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, explode_date_range
from regionlift.operators.calendar import span

BASELINE_DAYS = 28
VALID = "valid"
TEST, CONTROL = "test", "control"
BASELINE = "baseline"
FLIGHT = "flight"
CARRYOVER = "carryover"


def with_validation_status(flights: DataFrame) -> DataFrame:
    """Add both arms as deduplicated territory arrays, and a `status` of `valid` or the first failed check."""
    arms = {
        f"{arm}_arm": F.array_distinct(
            F.array_compact(F.coalesce(f"{arm}_regions", F.array()))
        )
        for arm in (TEST, CONTROL)
    }
    status = (
        F.when(
            ~(F.col("start_date") <= F.col("end_date")).eqNullSafe(True), "bad_dates"
        )
        .when((F.size("test_arm") == 0) | (F.size("control_arm") == 0), "empty_arm")
        .when(F.arrays_overlap("test_arm", "control_arm"), "arms_overlap")
        .otherwise(VALID)
    )
    return flights.withColumns(arms).withColumn("status", status)


def valid_flights(flights: DataFrame) -> DataFrame:
    return with_validation_status(flights).filter(F.col("status") == VALID)


def flights_overlapping(flights: DataFrame, period: Period) -> DataFrame:
    """Return the flights that overlap `period` by at least one day."""
    return flights.filter(
        (F.col("start_date") <= period.end) & (F.col("end_date") >= period.start)
    )


def explode_arm_members(flights: DataFrame) -> DataFrame:
    """Return one row per valid flight, `arm` and `tv_region` in that arm."""
    arms = F.explode(
        F.create_map(F.lit(TEST), "test_arm", F.lit(CONTROL), "control_arm")
    )
    per_arm = valid_flights(flights).select(
        "flight_id", "start_date", "end_date", arms.alias("arm", "names")
    )
    return per_arm.withColumn("tv_region", F.explode("names")).drop("names")


def build_arm_phases(
    flights: DataFrame, before: int = BASELINE_DAYS, after: int = 0
) -> DataFrame:
    """Expand `explode_arm_members` to one row per `phase`, with its `first_day` and `last_day`.

    The phases are the baseline (the preceding `before` days), the flight, and the carryover (the next `after` days).
    """
    start = F.col("start_date")
    end = F.col("end_date")
    ranges = {
        BASELINE: (F.date_sub(start, before), F.date_sub(start, 1)),
        FLIGHT: (start, end),
        CARRYOVER: (F.date_add(end, 1), F.date_add(end, after)),
    }
    phases = [
        F.struct(
            F.lit(phase).alias("phase"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
        for phase, (first_day, last_day) in ranges.items()
    ]
    return (
        explode_arm_members(flights)
        .select("*", F.inline(F.array(*phases)))
        .filter("first_day <= last_day")
    )


def join_to_phases(
    phases: DataFrame,
    df: DataFrame,
    how: str = "left",
    on: Sequence[str] = ("tv_region",),
) -> DataFrame:
    """Join each phase to the rows of `df` that match the `on` keys and whose `date` falls within the phase.

    This is an equi-join with a range condition. Dates are not exploded, so cost scales with traffic, not flight length.
    """
    renamed = df.withColumnsRenamed({name: f"_{name}" for name in on})
    key_conditions = [F.col(name) == F.col(f"_{name}") for name in on]
    in_phase = F.col("date").between(F.col("first_day"), F.col("last_day"))
    return phases.join(renamed, [*key_conditions, in_phase], how).drop(
        *(f"_{name}" for name in on)
    )


def explode_phase_dates(phases: DataFrame) -> DataFrame:
    """Return one row per phase and `date`. Long phases are first split into one-year chunks and repartitioned."""
    chunk_days = 366
    chunk_starts = F.explode(
        F.sequence("first_day", "last_day", F.make_dt_interval(F.lit(chunk_days)))
    )
    chunks = phases.withColumn("first_day", chunk_starts).repartition(
        phases.sparkSession.sparkContext.defaultParallelism
    )
    days = explode_date_range(
        "first_day", F.least(F.date_add("first_day", chunk_days - 1), "last_day")
    )
    return chunks.withColumn("date", days).drop("first_day", "last_day")


def get_required_period(flights: DataFrame, after: int) -> Period | None:
    """Return the period from the valid flights' earliest baseline day to `after` days past their latest end date."""
    first_day = F.greatest(
        F.date_sub("start_date", BASELINE_DAYS),
        F.lit(date.min.isoformat()).cast("date"),
    )
    last_day = F.least(F.date_add("end_date", after), F.lit(date.max))
    return span(
        valid_flights(flights).select(
            F.explode(F.array(first_day, last_day)).alias("date")
        ),
        "date",
    )


def explode_flight_years(flights: DataFrame, before: int = 0) -> DataFrame:
    """Return one row per valid flight and `year` it spans, including `before` lookback days, as a range join key."""
    years = F.sequence(F.year(F.date_sub("start_date", before)), F.year("end_date"))
    return valid_flights(flights).withColumn("year", F.explode(years))


def with_on_air(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Add an `on_air` flag based on each row's `tv_region` and `date`."""
    airings = explode_arm_members(flights).filter(in_arm(TEST)).groupBy("tv_region")
    airing_periods = airings.agg(
        F.collect_set(F.struct("start_date", "end_date")).alias("_booked")
    )
    on_air = F.exists(
        "_booked",
        lambda airing: F.col("date").between(airing["start_date"], airing["end_date"]),
    )
    return (
        df.join(airing_periods, "tv_region", "left")
        .withColumn("on_air", on_air.eqNullSafe(True))
        .drop("_booked")
    )


def get_on_air_territories(flights: DataFrame, before: int) -> DataFrame:
    """For each valid flight, return territories on air in any flight from `before` days before its start to its end."""
    other_flights = explode_flight_years(flights).select(
        "year", F.struct("start_date", "end_date", "test_arm").alias("other")
    )
    overlapping = (
        explode_flight_years(flights, before)
        .join(other_flights, "year")
        .filter(
            (F.col("other.start_date") <= F.col("end_date"))
            & (F.col("other.end_date") >= F.date_sub("start_date", before))
        )
    )
    return overlapping.select(
        "flight_id", F.explode("other.test_arm").alias("tv_region")
    ).distinct()


def in_arm(arm: str, phase: str | None = None) -> Column:
    """Return a predicate that filters `build_arm_phases` rows by arm and, optionally, phase."""
    matches_arm = F.col("arm") == arm
    return matches_arm if phase is None else matches_arm & (F.col("phase") == phase)


def comparison_cells() -> dict[str, Column]:
    """Return predicates on `build_arm_phases` rows for the four cells of a test versus control comparison."""
    return {
        "test_base": in_arm(TEST, BASELINE),
        "control_base": in_arm(CONTROL, BASELINE),
        "test_flight": in_arm(TEST, FLIGHT),
        "control_flight": in_arm(CONTROL, FLIGHT),
    }
