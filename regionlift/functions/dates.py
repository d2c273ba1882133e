"""Date ranges, shard names and calendar buckets, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.functions.numbers import column

GRAINS = ("day", "week", "month")
WEEKDAY_ALIGNED_YEAR_DAYS = 364
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}."
            )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @classmethod
    def before(cls, day: date) -> Period:
        return cls(date.min, day - timedelta(days=1))

    @classmethod
    def since(cls, day: date) -> Period:
        return cls(day, date.max)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]

    def moved_back(self, days: int) -> Period:
        return Period(
            self.start - timedelta(days=days), self.end - timedelta(days=days)
        )

    def previous(self) -> Period:
        """Return the immediately preceding period of the same length."""
        return self.moved_back(self.days)

    def year_ago(self) -> Period:
        """Return the period 52 weeks earlier, so that weekdays align."""
        return self.moved_back(WEEKDAY_ALIGNED_YEAR_DAYS)

    def holds(self, day: Column | str) -> Column:
        return column(day).between(self.start, self.end)


COMPARISONS = {"previous": Period.previous, "year_ago": Period.year_ago}


def get_comparison_period(period: Period, comparison: str) -> Period:
    if comparison not in COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; choose from {', '.join(COMPARISONS)}."
        )
    return COMPARISONS[comparison](period)


def get_comparison_periods(
    period: Period, comparison: str | None = None
) -> dict[str, Period]:
    """Return all comparison periods keyed by name, or only `comparison` if given."""
    return {
        name: get_comparison_period(period, name)
        for name in ([comparison] if comparison else COMPARISONS)
    }


def get_week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def format_shard_name(day: date) -> str:
    return day.isoformat().replace("-", "")


def parse_shard_date(text: Column | str) -> Column:
    """Parse a `yyyyMMdd` string arithmetically, which is several times cheaper per row than a format parser."""
    digits = column(text).cast("int")
    return F.make_date(
        (digits / 10000).cast("int"), (digits / 100).cast("int") % 100, digits % 100
    )


def parse_date_strict(text: Column, pattern: str) -> Column:
    """Parse `text` as a date, returning null unless it exactly matches `pattern` (e.g. `yyyy-MM-dd`)."""
    regex = "".join("[0-9]" if char.isalpha() else char for char in pattern)
    parts = [
        F.substring(text, pattern.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    is_well_formed = text.rlike(rf"\A{regex}\z") & (parts[0] != "0000")
    return F.when(is_well_formed, F.concat_ws("-", *parts).try_cast("date"))


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def truncate_date(grain: str, day: Column | str) -> Column:
    """Truncate `day` to the start of its day, week (Monday), month or quarter."""
    if grain not in (*GRAINS, "quarter"):
        raise ValueError(f"Unknown grain {grain!r}.")
    return column(day) if grain == "day" else F.trunc(day, grain)


def buckets(day: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode `day` into one (`grain`, `bucket`) row per grain, so all grains can be aggregated in one pass."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(grain).alias("grain"),
                    truncate_date(grain, day).alias("bucket"),
                )
                for grain in grains
            )
        )
    )


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    return F.explode(F.sequence(start, end))
