"""Default dates and periods for queries."""

from datetime import date

from regionlift.functions.dates import Period

TODAY = date(2025, 6, 30)
REPORTING_PERIOD = Period(date(2025, 4, 1), TODAY)
HALO_BASELINE = Period(date(2024, 4, 1), date(2024, 6, 30))
FORECAST_START = date(2025, 5, 5)
