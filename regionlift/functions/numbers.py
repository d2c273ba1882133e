"""Exact monetary arithmetic, and safe division that returns null when the divisor is 0.

Amounts are summed as decimals, so totals never depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = "decimal(38,6)"
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_total(amount: Column | str) -> Column:
    """Sum a group's amounts exactly, then round to 2 decimal places, half away from zero."""
    return F.round(total(amount), 2)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return F.try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def growth_rate(value: Column | str, baseline: Column | str) -> Column:
    """Return the relative change from `baseline`, e.g. 0.1 for a 10% increase."""
    return safe_divide(value, baseline) - 1


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over a group, or null if either series is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def fraction_at_least(
    num: Column, denom: Column, other_num: Column, other_denom: Column
) -> Column:
    """Check num / denom >= other_num / other_denom exactly, for integer-valued decimals below 10^24.

    Cross-multiplying would overflow a decimal, so the denominators, which must be positive, are split
    into high and low digits and the difference is computed in two parts.
    """
    base = F.lit(10**12)

    def split_high_low(value: Column) -> tuple[Column, Column]:
        low = F.pmod(value, base)
        return ((value - low) / base).cast(INTEGER_DECIMAL_TYPE), low

    high, low = split_high_low(denom)
    other_high, other_low = split_high_low(other_denom)
    carry, _ = split_high_low(num * other_low - other_num * low)
    return num * other_high - other_num * high + carry >= 0


def format_output(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the output columns (all by default) and cast decimals to doubles."""
    result = df.select(*columns) if columns else df
    decimal_cols = [
        field.name for field in result.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        result.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
        if decimal_cols
        else result
    )
