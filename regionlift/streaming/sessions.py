"""Incrementally update the stored sessions and marts as export rows arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionlift.operators.events import SESSION_INPUT_COLUMNS, flatten
from regionlift.operators.marts import Mart, label_sessions
from regionlift.operators.sessions import merge_pieces, roll_up
from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import run_concurrently
from regionlift.sources import schemas
from regionlift.sources.export import daily_shards
from regionlift.sources.tables import distinct_values
from regionlift.streaming.feed import Feed, checkpoint_location
from regionlift.streaming.upsert import materialize_batch, materialize_batch_with_values


def maintain_warehouse(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that merges each micro-batch into the stored sessions and marts.

    An event can arrive weeks late and still change its session's city or first touch, so no watermark could
    safely evict streaming state. The session table serves as the state instead. Each batch looks up its
    visitors there, upserts only the changed sessions and applies the delta to the marts. The warehouse must
    have a territory map, and the feed must contain only rows not yet included in the stored sessions.
    """
    if not warehouse.sessions.exists() and warehouse.stored_days():
        raise ValueError(
            f"{warehouse.root} has marts but no sessions to add to. Backfill it with its sessions first."
        )
    checkpoint_dir = checkpoint_location(warehouse.root, "sessions")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        _merge_batch(warehouse, events, checkpoint_dir, batch_id)

    events = flatten(daily_shards(feed.read(warehouse.spark, schemas.EXPORT))).select(
        *SESSION_INPUT_COLUMNS
    )
    return feed.start_batches(events, process_batch, checkpoint_dir)


def _merge_batch(
    warehouse: Warehouse, events: DataFrame, checkpoint_dir: str, batch_id: int
) -> None:
    def stage_result(name: str, df: DataFrame) -> DataFrame:
        return materialize_batch(
            warehouse.spark, f"{checkpoint_dir}/pending_{name}", batch_id, df
        )

    territory_map = warehouse.territory_map.read()
    rolled_up = roll_up(events)
    labelled = label_sessions(rolled_up, territory_map)
    incoming, days = materialize_batch_with_values(
        warehouse.spark, f"{checkpoint_dir}/pending_pieces", batch_id, labelled, "dt"
    )
    if not days:
        return
    before = stage_result(
        "visitors", _read_affected_sessions(warehouse, incoming, days)
    )
    if merge_days := distinct_values(before, "dt"):
        # On days when none of the batch's visitors has a stored session, the incoming sessions need no merge.
        needs_merge = _is_on_dates(merge_days)
        is_untouched = F.col("untouched").eqNullSafe(True)
        fragments = (
            before.filter(~is_untouched)
            .drop("untouched")
            .unionByName(incoming.filter(needs_merge))
        )
        merged = stage_result(
            "changes",
            label_sessions(
                merge_pieces(fragments.select(*rolled_up.columns)), territory_map
            ),
        )
        changed = merged.unionByName(incoming.filter(~needs_merge))
        after = before.filter(is_untouched).drop("untouched").unionByName(changed)
    else:
        before, changed, after = before.limit(0), incoming, incoming

    def stage_mart_update(mart: Mart) -> DataFrame:
        return stage_result(
            mart.name, mart.revised(warehouse.mart(mart).read(days), before, after)
        )

    jobs = [
        *(partial(stage_mart_update, mart) for mart in warehouse.marts),
        partial(warehouse.sessions.upsert, changed, days),
    ]
    updated_marts = dict(
        zip(warehouse.marts, run_concurrently(warehouse.spark, call, jobs))
    )
    warehouse.write_marts(updated_marts, days)
    # Sketches do not support deletion, so sketch-based marts must be rebuilt.
    warehouse.rebuild_marts(
        days,
        [mart for mart in warehouse.maintained_marts() if mart not in updated_marts],
    )


def _read_affected_sessions(
    warehouse: Warehouse, incoming: DataFrame, days: list[date]
) -> DataFrame:
    """Read the stored sessions that the batch updates, plus related ones the marts need, flagged as `untouched`."""
    stored_days = set(warehouse.sessions.partitions())
    incoming_on_stored_days = incoming.filter(
        _is_on_dates(day for day in days if str(day) in stored_days)
    )

    def join_to_batch(
        df: DataFrame, column: Column | str, how: str = "left_semi"
    ) -> DataFrame:
        """Join stored rows to the batch on day and `column`. The struct key makes the join null-safe."""
        join_key = F.struct("dt", column)
        return df.join(
            incoming_on_stored_days.select(join_key.alias("arrived")),
            join_key == F.col("arrived"),
            how,
        )

    stored_sessions = warehouse.sessions.read(days)
    if not warehouse.marts:
        # A visitor's other sessions on the same day are needed only for the marts' distinct user counts.
        return join_to_batch(stored_sessions, "session_id").withColumn(
            "untouched", F.lit(False)
        )
    # Visitor ids that differ only in trailing dashes can produce the same session id, so give them one join key.
    visitor_key = F.regexp_replace("user_pseudo_id", "-+$", "").alias("visitor")
    visitor_sessions = join_to_batch(stored_sessions, visitor_key)
    # The batch has one row per day and session id, so this join cannot duplicate rows.
    return (
        join_to_batch(visitor_sessions, "session_id", "left")
        .withColumn("untouched", F.isnull("arrived"))
        .drop("arrived")
    )


def _is_on_dates(days: Iterable[date]) -> Column:
    return F.col("dt").isNotNull() & F.col("dt").isin(list(days))
