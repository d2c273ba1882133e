"""Test that the session stream avoids redundant reads and joins."""

from regionlift.functions.dates import Period
from regionlift.operators.marts import MARTS, union_marts
from regionlift.plans import build
from regionlift.plans.warehouse import Warehouse
from regionlift.sources.tables import PartitionedTable, distinct_values
from regionlift.sources.upserts import UpsertTable
from regionlift.streaming import sessions, upsert
from regionlift.streaming.feed import Feed, checkpoint_location
from tests.builders import (
    BURFORD,
    BASE_DATE,
    make_city_map,
    offset_date,
    make_event,
    export,
    make_df,
    make_sessions,
    collect_sorted_tuples,
)
from tests.comparing import (
    assert_marts_match_full_build,
    assert_same_rows,
    get_physical_plan,
)
from tests.stopping import stopped_after_writing
from tests.writes import capture_write_plans


def make_backfilled_warehouse(spark, base_dir, rows, marts=MARTS):
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), marts)
    build.store_map(warehouse, make_city_map(spark))
    build.backfill(warehouse, export(spark, rows), Period(BASE_DATE, BASE_DATE))
    return warehouse


def run_session_stream(warehouse, rows=()):
    feed = Feed(f"{warehouse.root}-feed")
    if rows:
        export(warehouse.spark, rows).write.mode("append").parquet(feed.folder)
    sessions.maintain_warehouse(feed, warehouse).awaitTermination()


def test_batch_is_joined_once_for_both_marts_and_not_rescanned_for_dates(
    spark, tmp_path, monkeypatch
):
    existing_rows = [make_event(sid=1), make_event(sid=2)]
    batch_rows = [make_event(sid=2, place=BURFORD), make_event(day=offset_date(1))]
    warehouse = make_backfilled_warehouse(spark, tmp_path, existing_rows)
    scanned_dirs = []

    def spy_distinct_values(df, column):
        scanned_dirs.extend({path.split("/")[-2] for path in df.inputFiles()})
        return distinct_values(df, column)

    for module in (sessions, upsert):
        monkeypatch.setattr(module, "distinct_values", spy_distinct_values)
    plans = capture_write_plans(monkeypatch)
    run_session_stream(warehouse, batch_rows)

    assert not [mart.name for mart in MARTS if "Join" in plans[f"pending_{mart.name}"]]
    assert scanned_dirs == ["pending_visitors"]
    assert_marts_match_full_build(warehouse, existing_rows + batch_rows)


def test_edge_case_user_ids_and_duplicate_rows_match_full_build_after_restart(
    spark, tmp_path
):
    existing_rows = [
        make_event(user=None),
        make_event(user=""),
        make_event(user="a", sid=-1),
        make_event(user="a", sid=2),
        make_event(sid=None),
    ]
    relocated_rows = [
        make_event(user=None, sid=5, place=BURFORD),
        make_event(user="a-", sid=1, place=BURFORD),
    ]
    batch_rows = [
        *relocated_rows,
        *relocated_rows,
        make_event(user="", sid=2, at=None, place=None),
        make_event(user=None, day=offset_date(1)),
    ]
    warehouse = make_backfilled_warehouse(spark, tmp_path, existing_rows)
    with stopped_after_writing("pending_visitors"):
        run_session_stream(warehouse, batch_rows)
    run_session_stream(warehouse)

    assert_same_rows(
        warehouse.sessions.read(), make_sessions(spark, existing_rows + batch_rows)
    )
    assert_marts_match_full_build(warehouse, existing_rows + batch_rows)


def test_session_without_new_events_keeps_territory_after_map_update(spark, tmp_path):
    warehouse = make_backfilled_warehouse(
        spark, tmp_path, [make_event(sid=1), make_event(sid=2)]
    )
    build.store_map(
        warehouse, make_city_map(spark, [("North", "Ashford", "C", 51.0, 0.0)])
    )
    run_session_stream(warehouse, [make_event(sid=2)])

    sessions_df = warehouse.sessions.read()
    assert collect_sorted_tuples(sessions_df, "sid", "n_events", "tv_region") == [
        (1, 1, "A"),
        (2, 2, "C"),
    ]
    assert_same_rows(
        warehouse.stacked_marts(),
        union_marts({mart: mart.build(sessions_df) for mart in MARTS}),
    )


def test_batch_of_new_visitors_skips_merge_even_on_replay(spark, tmp_path, monkeypatch):
    existing_rows = [make_event()]
    batch_rows = [make_event(user="bo"), make_event(day=offset_date(1))]
    warehouse = make_backfilled_warehouse(spark, tmp_path, existing_rows)
    plans = capture_write_plans(monkeypatch)
    with stopped_after_writing("session_updates"):
        run_session_stream(warehouse, batch_rows)
    run_session_stream(warehouse)

    assert "pending_changes" not in plans
    assert_same_rows(
        warehouse.sessions.read(), make_sessions(spark, existing_rows + batch_rows)
    )
    assert_marts_match_full_build(warehouse, existing_rows + batch_rows)


def test_stream_only_partitions_are_read_without_join(spark, tmp_path):
    existing_rows = [make_event()]
    batch_rows = [
        make_event(day=offset_date(1)),
        make_event(day=offset_date(1), user=None),
    ]
    warehouse = make_backfilled_warehouse(spark, tmp_path, existing_rows, marts=())
    run_session_stream(warehouse, batch_rows)
    run_session_stream(warehouse, batch_rows)

    assert "Join" not in get_physical_plan(warehouse.sessions.read())
    assert_same_rows(
        warehouse.sessions.read(),
        make_sessions(spark, existing_rows + batch_rows + batch_rows),
    )


def test_without_marts_only_sessions_with_new_events_are_looked_up(spark, tmp_path):
    existing_rows = [
        make_event(user=None),
        make_event(user=""),
        make_event(user="a", sid=-1),
        make_event(user="a", sid=2),
    ]
    relocated_rows = [
        make_event(user=None, sid=5, place=BURFORD),
        make_event(user="a-", sid=1, place=BURFORD),
    ]
    batch_rows = [
        *relocated_rows,
        *relocated_rows,
        make_event(user="", sid=2),
        make_event(sid=None),
        make_event(day=offset_date(1)),
    ]
    warehouse = make_backfilled_warehouse(spark, tmp_path, existing_rows, marts=())
    with stopped_after_writing("session_updates"):
        run_session_stream(warehouse, batch_rows)
    run_session_stream(warehouse)

    pending_visitors_df = spark.read.parquet(
        f"{checkpoint_location(warehouse.root, 'sessions')}/pending_visitors"
    )
    assert collect_sorted_tuples(pending_visitors_df, "session_id") == [
        ("a--1",),
        (None,),
    ]
    assert_same_rows(
        warehouse.sessions.read(), make_sessions(spark, existing_rows + batch_rows)
    )


def test_upsert_replaces_rows_with_null_partition_or_key(spark, tmp_path):
    schema = "shard string, id string, n bigint"
    table = UpsertTable(
        PartitionedTable(spark, f"{tmp_path}/base", schema, "shard"),
        f"{tmp_path}/updates",
        "id",
    )
    table.replace(
        make_df(spark, schema, [(None, None, 1), ("a", None, 1), ("a", "x", 1)])
    )
    table.upsert(
        make_df(spark, schema, [(None, None, 2), ("a", None, 2), ("b", "x", 2)]),
        ["a", "b"],
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", "x", 1),
        ("a", None, 2),
        ("b", "x", 2),
        (None, None, 2),
    ]
