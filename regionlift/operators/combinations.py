"""Distributed enumeration of k-combinations, for results computed over all subsets of a given size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHOICES_PER_TASK_ROW = 10_000


def combinations(df: DataFrame, array_col: str, size: str) -> DataFrame:
    """Expand each row into one row per `size`-element combination of `array_col`, stored in `chosen`.

    Combinations are indexed, index ranges are distributed across tasks, and each task derives a combination
    from its index alone (unranking). This needs no join and parallelises even a single large array.
    """
    count_sql = f"aggregate(sequence(1, {size}), 1L, (ways, i) -> ways * (size({array_col}) - {size} + i) div i)"
    counted = df.withColumn("_ways", F.expr(count_sql)).filter(F.col("_ways") > 0)
    ranges = counted.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _ways - 1, {CHOICES_PER_TASK_ROW}L))")
    )
    indexed = ranges.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).withColumn(
        "_number",
        F.expr(
            f"explode(sequence(_first, least(_first + {CHOICES_PER_TASK_ROW}, _ways) - 1))"
        ),
    )

    # Of the `ways` remaining combinations, those containing the next member have the lowest indices.
    count_with_member_sql = (
        f"(state.ways * ({size} - size(state.chosen)) div state.unseen)"
    )
    unrank_sql = f"""
        aggregate(
            {array_col},
            struct(_number AS number, _ways AS ways, size({array_col}) AS unseen, slice({array_col}, 1, 0) AS chosen),
            (state, member) -> if(
                state.number < {count_with_member_sql},
                struct(state.number, {count_with_member_sql} AS ways, state.unseen - 1 AS unseen,
                       concat(state.chosen, array(member)) AS chosen),
                struct(state.number - {count_with_member_sql} AS number, state.ways - {count_with_member_sql} AS ways,
                       state.unseen - 1 AS unseen, state.chosen)),
            state -> state.chosen)
    """
    return indexed.withColumn("chosen", F.expr(unrank_sql)).drop(
        "_ways", "_first", "_number"
    )
