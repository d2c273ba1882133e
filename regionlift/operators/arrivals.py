"""Arrival delay of exported rows relative to the daily refresh."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR
from regionlift.functions.numbers import column

# UTC hour of the scheduled refresh, and its lookback window in days before the run date.
RUN_HOUR = 9
REFRESH_DAYS = 4


def scheduled_run_time(day: date) -> datetime:
    return datetime.combine(day, time(RUN_HOUR), timezone.utc)


def arrival_delay_days(date_col: Column | str) -> Column:
    """Return the number of days from `date_col` to the first scheduled run that can read the row."""
    run_micros = (
        F.unix_date(column(date_col)).cast("long") * MICROS_PER_DAY
        + RUN_HOUR * MICROS_PER_HOUR
    )
    delay = F.unix_micros("landed_at") - run_micros
    whole_days = F.call_function("div", delay, F.lit(MICROS_PER_DAY))
    return F.when(delay < 0, 0).otherwise(whole_days + 1).cast("int")


def is_late(date_col: Column | str, refresh_days: int = REFRESH_DAYS) -> Column:
    """Return whether the row arrived after the last scheduled run that covers its date."""
    return arrival_delay_days(date_col) > refresh_days
