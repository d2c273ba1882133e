"""Best-fit bin packing of pieces into sequences, in bulk-synchronous rounds.

Each round range-partitions the unplaced pieces together with the gaps (free space) of the open sequences
and sorts them by descending size. Assignment then reduces to bracket matching, where a gap opens and a
piece closes: each piece matches the tightest gap not taken by a longer piece, as in sequential best fit.
A prefix sum over the ranges gives every row its nesting depth, so contention for a gap is resolved by rank
without comparing pieces directly. Gaps are then updated, and unmatched pieces carry over to the next
round. Packing takes about six rounds.

Only a size histogram, bounded by the capacity, is collected to the driver. Every round is checkpointed to
the shared folder, so losing an executor costs at most part of one round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.llm.expressions import int_array_literal
from regionlift.runtime import scratch, stage

ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unplaced pieces and of gaps for each size from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def take(cls, df: DataFrame, capacity: int) -> _SizeHistogram:
        valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in (
            df.groupBy(F.isnull("piece"), valid_size).count().collect()
        ):
            if size is None:
                raise ValueError(f"{count} pieces have no length from 1 to {capacity}.")
            counts[int(is_gap), size] = count
        return cls(*counts)

    def sequences_lacking(self) -> int:
        """Return a lower bound on the number of new sequences needed, so none is opened unnecessarily.

        For each length, the pieces at least that long must fit into the gaps by both count and total tokens.
        """
        sizes = np.arange(len(self.pieces))
        lengths = np.flatnonzero(self.pieces)
        num_needed = num_pieces = num_tokens = 0
        for length in lengths[::-1]:
            num_pieces += self.pieces[length]
            num_tokens += self.pieces[length] * length
            slots = sizes // length
            for demand, supply in (
                (num_pieces, slots),
                (num_tokens, np.minimum(sizes, slots * lengths[-1])),
            ):
                num_needed = max(
                    num_needed, math.ceil((demand - supply @ self.gaps) / supply[-1])
                )
        return num_needed

    def with_empty_sequences(self, count: int) -> _SizeHistogram:
        return _SizeHistogram(
            self.pieces, np.append(self.gaps[:-1], self.gaps[-1] + count)
        )

    def seats(self) -> np.ndarray:
        """Return the slots per gap size: how many pieces a gap can accept in one round without overflowing.

        Tighter gaps take the longest pieces, so a gap's rank bounds the length of the pieces it can receive.
        """
        lengths = np.flatnonzero(self.pieces)[::-1]
        cumulative_counts = np.cumsum(self.pieces[lengths])[:-1]
        slots = (np.arange(len(self.gaps)) >= lengths[-1]).astype(np.int64)
        num_allocated = 0
        for size in lengths[0] + np.flatnonzero(self.gaps[lengths[0] :]):
            slots[size] = (
                size
                // lengths[
                    np.searchsorted(cumulative_counts, num_allocated, side="right")
                ]
            )
            num_allocated += slots[size] * self.gaps[size]
        return slots


def _assign_ranges(
    df: DataFrame, histogram: _SizeHistogram, rows_per_range: int
) -> tuple[DataFrame, int]:
    """Return `df` with each row's `range` partition in the sort order, and the number of ranges.

    The histogram gives balanced ranges without sampling, so boundaries are the same when a task is recomputed.
    To avoid skew, rows of equal size are spread by hash across their interval of the sort order.
    """
    counts = np.column_stack([histogram.gaps, histogram.pieces])[::-1].ravel()
    bin_index = 2 * (len(histogram.gaps) - 1 - F.col("size")) + F.isnotnull(
        "piece"
    ).cast("int")
    salt = F.pmod(
        F.xxhash64("sequence_id", "piece"), int_array_literal(counts)[bin_index]
    )
    rank = int_array_literal(np.cumsum(counts) - counts)[bin_index] + salt
    num_ranges = max(
        math.ceil(counts.sum() / rows_per_range),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.withColumn(
            "range", F.floor(rank / math.ceil(counts.sum() / num_ranges)).cast("int")
        ),
        num_ranges,
    )


def _match_pieces_to_gaps(
    df: DataFrame, histogram: _SizeHistogram, rows_per_range: int
) -> DataFrame:
    """Return one row per gap slot, with its `piece` if matched, plus one row per unmatched piece."""
    is_gap = F.isnotnull("sequence_id")
    sort_keys = [F.desc("size"), F.desc(is_gap)]
    ranged_df, num_ranges = _assign_ranges(df, histogram, rows_per_range)
    steps_df = ranged_df.withColumn(
        "step",
        F.when(is_gap, int_array_literal(histogram.seats())[F.col("size")]).otherwise(
            -1
        ),
    )
    steps_df = steps_df.filter(F.col("step") != 0)

    # Compute the starting depth of each range's prefix sum (one row per range).
    totals_df = steps_df.groupBy("range").agg(F.sum("step").alias("total"))
    offsets_df = totals_df.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias(
            "carried"
        ),
    )
    range_window = Window.partitionBy("range").orderBy(
        *sort_keys, "sequence_id", "piece"
    )
    depth = F.col("carried") + F.sum("step").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depths_df = (
        steps_df.repartitionById(num_ranges, "range")
        .join(F.broadcast(offsets_df), "range")
        .withColumn("depth", depth)
    )

    slot_levels = F.sequence(F.col("depth") - F.col("step") + 1, "depth")
    levels_df = depths_df.withColumn(
        "level",
        F.explode(F.when(is_gap, slot_levels).otherwise(F.array(F.col("depth") + 1))),
    )
    # Within a level, slots and pieces alternate and no size repeats, so the capacity bounds the partition size.
    level_window = Window.partitionBy("level").orderBy(*sort_keys)
    paired_df = levels_df.select(
        "sequence_id",
        "size",
        F.coalesce("piece", F.lead("piece").over(level_window)).alias("piece"),
        F.lag("sequence_id").over(level_window).alias("seated_in"),
    )
    return paired_df.filter(F.isnull("seated_in")).drop("seated_in")


def _get_remaining_pieces_and_gaps(matched_df: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the remaining gaps after a round."""
    slots_df = matched_df.filter(F.isnotnull("sequence_id"))
    remaining_size = F.max("size") - F.coalesce(F.sum("piece.length"), F.lit(0))
    gaps_df = (
        slots_df.groupBy("sequence_id")
        .agg(remaining_size.cast("int").alias("size"))
        .filter(F.col("size") > 0)
    )
    return matched_df.filter(F.isnull("sequence_id")).unionByName(
        gaps_df, allowMissingColumns=True
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    length_col: str = "length",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, placing a sequence's pieces contiguously from 0.

    Lengths must be between 1 and `capacity`. Every row is placed exactly once, including duplicates. Ties are
    broken by the other columns, so the result does not depend on partitioning. Those columns may contain
    nulls; keep them few, as they pass through every round. Existing `sequence_id` and `offset` columns are
    overwritten.
    """
    spark = pieces_df.sparkSession
    size = F.col(length_col).cast("int")
    pending_df = pieces_df.select(
        F.lit(None).cast("long").alias("sequence_id"),
        size.alias("size"),
        F.struct(size.alias("length"), F.struct("*").alias("row")).alias("piece"),
    )
    with scratch(spark, "packing") as checkpoint:
        pending_df = checkpoint(pending_df)
        round_dfs, num_sequences = [pending_df.limit(0)], 0
        while (histogram := _SizeHistogram.take(pending_df, capacity)).pieces.any():
            num_new = histogram.sequences_lacking()
            new_sequences_df = (
                spark.range(num_sequences, num_sequences + num_new)
                .toDF("sequence_id")
                .withColumn("size", F.lit(capacity))
            )
            num_sequences += num_new
            candidates_df = pending_df.unionByName(
                new_sequences_df, allowMissingColumns=True
            )
            round_dfs.append(
                checkpoint(
                    _match_pieces_to_gaps(
                        candidates_df,
                        histogram.with_empty_sequences(num_new),
                        rows_per_range,
                    )
                )
            )
            pending_df = _get_remaining_pieces_and_gaps(round_dfs[-1])

        placed_df = reduce(DataFrame.unionByName, round_dfs).dropna(
            subset=["sequence_id", "piece"]
        )
        preceding_window = (
            Window.partitionBy("sequence_id")
            .orderBy(F.desc("piece"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = placed_df.withColumn(
            "offset", F.coalesce(F.sum("piece.length").over(preceding_window), F.lit(0))
        )
        row = (
            F.col("piece.row")
            .withField("sequence_id", F.col("sequence_id"))
            .withField("offset", F.col("offset"))
        )
        return stage(offsets_df.select(row.alias("row")).select("row.*"), "packed")


def build_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of `split_into_pieces` and concatenate the token ids into one row per training sequence.

    Each row has the `sequence_id`, the packed `ids`, and the ordered `doc_ids` and `lengths` of its pieces for
    building attention masks. The ids are written once and shuffled twice, regardless of the number of rounds.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    indexed_df = stage(pieces_df.select(row_id, "doc_id", "length", "ids"), "pieces")
    placements_df = pack_pieces(indexed_df.select("number", "length"), capacity).drop(
        "length"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = (
        indexed_df.join(placements_df, "number")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("content"))
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "content.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("content.doc_id").alias("doc_ids"),
        F.col("content.length").alias("lengths"),
    )
