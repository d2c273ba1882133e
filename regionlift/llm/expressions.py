"""Column expressions for processing arrays within a single row."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers using `combine`.

    Appending to an array copies it, so long arrays are scanned in blocks, carrying the running result forward.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                initial_values,
                lambda block, initial: F.slice(
                    scan(block, initial), 2, _SCAN_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_floor_index(sorted_array: Column, value: Column) -> Column:
    """Binary search a sorted, non-empty array for the index of the last element <= `value`, or 0 if there is none."""

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal, sent to the JVM in one call rather than one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
