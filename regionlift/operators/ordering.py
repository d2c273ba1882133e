"""Ranks, running totals and lags over tables of any size, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.runtime import materialize, shuffle_partitions


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows, numbered in `position`. Each partition emits only its local top `limit`."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group. Spark applies the limit both before and after the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
) -> DataFrame:
    """Add a global row number, `position`, sorted by `order_by`, which must have no ties.

    For each column in `sums`, add an inclusive running total `<name>_so_far` and a grand total `<name>_overall`.
    For each column in `lags`, add the previous row's value as `previous_<name>`.

    Rows are range-partitioned into blocks of similar size, so a skewed key is spread over many blocks.
    Each block is processed independently, then offset by a one-row summary of the preceding blocks.
    The checkpoint pins the block boundaries, which could otherwise change on recomputation.
    """
    range_partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks = materialize(
        range_partitioned.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_offset": F.monotonically_increasing_id(),
            }
        )
    )

    block_summaries = blocks.groupBy("_block").agg(
        F.count("*").alias("_rows"),
        *(F.sum(name).alias(f"_sum_{name}") for name in sums),
        *(F.max_by(name, "_offset").alias(f"_last_{name}") for name in lags),
    )
    summary_window = Window.orderBy("_block")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_summaries.select(
        "_block",
        F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias("position"),
        *(
            F.coalesce(F.sum(f"_sum_{name}").over(preceding_window), F.lit(0)).alias(
                f"{name}_so_far"
            )
            for name in sums
        ),
        *(
            F.sum(f"_sum_{name}").over(unbounded_window).alias(f"{name}_overall")
            for name in sums
        ),
        *(
            F.lag(f"_last_{name}").over(summary_window).alias(f"previous_{name}")
            for name in lags
        ),
    )

    block_window = Window.partitionBy("_block").orderBy("_offset")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(block_window)
    global_cols = {
        "position": F.col("position") + row_number,
        **{
            f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in sums
        },
        **{
            f"previous_{name}": F.when(
                row_number == 1, F.col(f"previous_{name}")
            ).otherwise(F.lag(name).over(block_window))
            for name in lags
        },
    }
    # Hash partitioning would put several blocks in one partition. `block_offsets` has only one row per partition.
    partitioned_blocks = blocks.repartitionById(
        shuffle_partitions(df.sparkSession), "_block"
    )
    return (
        partitioned_blocks.join(F.broadcast(block_offsets), "_block")
        .withColumns(global_cols)
        .drop("_block", "_offset")
    )
