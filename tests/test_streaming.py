"""Test that streams match batch results for any file arrival pattern, even after a crash between write and commit."""

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.operators.marts import CHANNEL_MART
from regionlift.plans import build
from regionlift.plans.repair import find_stale_days
from regionlift.plans.warehouse import Warehouse
from regionlift.streaming.deduplication import DeduplicatedExport
from regionlift.streaming.feed import Feed, checkpoint_location
from regionlift.streaming.intraday import HourlyResponse
from regionlift.streaming.late_routing import RoutedExport
from regionlift.streaming.restatements import apply_notices, mart_with_notices
from regionlift.streaming.sessions import maintain_warehouse
from tests.builders import (
    BURFORD,
    BASE_DATE,
    make_arrow_table,
    make_city_map,
    offset_date,
    make_event_param,
    make_event,
    export,
    make_df,
    moment,
    make_sessions,
    collect_sorted_tuples,
)
from tests.comparing import (
    assert_marts_match_full_build,
    assert_same_rows,
    list_parquet_files,
)
from tests.stopping import stopped_after_writing

INTRADAY_TABLE = "intraday_20250610"


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def warehouse(spark, tmp_path):
    target_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    build.store_map(target_warehouse, make_city_map(spark))
    return target_warehouse


def write_feed_file(feed, rows, table="web_events"):
    pq.write_table(
        make_arrow_table(table, rows), Path(feed.folder, f"{uuid.uuid4().hex}.parquet")
    )


@pytest.mark.parametrize(
    "last_written", ["pending_changes", "session_updates", CHANNEL_MART.name]
)
def test_late_event_updates_session_exactly_once(spark, feed, warehouse, last_written):
    initial_rows = [
        make_event("purchase", at=9, touch=("x", "email", None), amount=3),
        make_event(day=offset_date(-30), user=None),
    ]
    late_rows = [
        initial_rows[0],
        make_event(at=1, place=BURFORD, touch=("google", "organic", None)),
        make_event(user=None),
    ]
    write_feed_file(
        feed,
        [*initial_rows, make_event(sid=None), make_event(table_suffix=INTRADAY_TABLE)],
    )
    maintain_warehouse(feed, warehouse).awaitTermination()
    unaffected_files = list_parquet_files(
        f"{warehouse.sessions.updates_path}/dt={offset_date(-30)}"
    )

    write_feed_file(feed, late_rows)
    with stopped_after_writing(last_written):
        maintain_warehouse(feed, warehouse).awaitTermination()
    maintain_warehouse(feed, warehouse).awaitTermination()

    assert_same_rows(
        warehouse.sessions.read(), make_sessions(spark, initial_rows + late_rows)
    )
    assert_marts_match_full_build(warehouse, initial_rows + late_rows)
    assert (
        list_parquet_files(f"{warehouse.sessions.updates_path}/dt={offset_date(-30)}")
        == unaffected_files
    )


def test_running_stream_updates_backfill_and_skips_empty_batches(
    spark, feed, warehouse
):
    build.backfill(
        warehouse, export(spark, [make_event()]), Period(BASE_DATE, BASE_DATE)
    )
    query = maintain_warehouse(
        Feed(feed.folder, interval="100 milliseconds"), warehouse
    )
    try:
        for rows in (
            [make_event(table_suffix=INTRADAY_TABLE)],
            [make_event("purchase", amount=2)],
        ):
            staging_path = Path(feed.folder).with_name("arriving.parquet")
            pq.write_table(make_arrow_table("web_events", rows), staging_path)
            staging_path.rename(Path(feed.folder, f"{uuid.uuid4().hex}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_marts_match_full_build(
        warehouse, [make_event(), make_event("purchase", amount=2)]
    )


def test_small_batch_writes_only_affected_sessions_and_keeps_user_counts_exact(
    spark, feed, warehouse
):
    existing_rows = [
        *(make_event(user=f"visitor {n}") for n in range(500)),
        make_event(sid=1),
        make_event(sid=2),
        make_event(user=None),
    ]
    build.backfill(
        warehouse, export(spark, existing_rows), Period(BASE_DATE, BASE_DATE)
    )
    base_files = list_parquet_files(warehouse.sessions.base.path)
    late_rows = [
        make_event(sid=2, place=BURFORD),
        make_event(sid=3),
        make_event("purchase", user=None, place=BURFORD, amount=0.005),
    ]
    write_feed_file(feed, late_rows)
    maintain_warehouse(feed, warehouse).awaitTermination()

    assert warehouse.sessions.updates.read().count() == 3
    assert list_parquet_files(warehouse.sessions.base.path) == base_files
    assert_marts_match_full_build(warehouse, existing_rows + late_rows)
    assert (
        find_stale_days(
            warehouse,
            export(spark, existing_rows + late_rows),
            Period(BASE_DATE, BASE_DATE),
        )
        == []
    )

    assert warehouse.sessions.compact() == [BASE_DATE]
    assert warehouse.sessions.updates.read().isEmpty()
    assert_same_rows(
        warehouse.sessions.base.read(), make_sessions(spark, existing_rows + late_rows)
    )


def test_sessions_in_new_partition_are_not_merged_on_replay(spark, feed, warehouse):
    existing_rows = [make_event()]
    build.backfill(
        warehouse, export(spark, existing_rows), Period(BASE_DATE, BASE_DATE)
    )
    batch_rows = [
        make_event("purchase", amount=2),
        *(make_event(day=offset_date(1), user=user) for user in ("ann", "bo", None)),
    ]
    write_feed_file(feed, batch_rows)
    with stopped_after_writing("session_updates"):
        maintain_warehouse(feed, warehouse).awaitTermination()
    maintain_warehouse(feed, warehouse).awaitTermination()

    merged_df = spark.read.parquet(
        f"{checkpoint_location(warehouse.root, 'sessions')}/pending_changes"
    )
    assert collect_sorted_tuples(merged_df, "dt", "n_events") == [(BASE_DATE, 2)]
    assert_same_rows(
        warehouse.sessions.read(), make_sessions(spark, existing_rows + batch_rows)
    )
    assert_marts_match_full_build(warehouse, existing_rows + batch_rows)


def run_notices(feed, warehouse, original_rows, restated_rows):
    source_dfs = export(warehouse.spark, original_rows), make_df(
        warehouse.spark, "restated_events", restated_rows
    )
    apply_notices(
        feed, warehouse, lambda: source_dfs[0], lambda: source_dfs[1]
    ).awaitTermination()


def test_restatement_updates_all_dates_in_shard_and_persists_after_refresh_and_rebuild(
    spark, feed, warehouse
):
    shard = f"{BASE_DATE:%Y%m%d}"
    period = Period(BASE_DATE, offset_date(1))
    next_day_event = make_event(day=offset_date(1))
    mismatched_shard_event = make_event(
        day=offset_date(1), user="bo", table_suffix=shard
    )
    original_rows = [
        make_event("purchase", amount=100),
        mismatched_shard_event,
        next_day_event,
    ]
    restated_rows = [make_event("purchase", amount=5, notice_id=7)]
    export_df = export(spark, original_rows)
    build.backfill(warehouse, export_df, period)
    write_feed_file(feed, [(7, shard, moment(BASE_DATE), None)], "restatement_notices")
    run_notices(feed, warehouse, original_rows, restated_rows)
    assert find_stale_days(warehouse, export_df, period) == []

    build.scheduled_refresh(warehouse, export_df, offset_date(3))
    assert_marts_match_full_build(warehouse, [*restated_rows, next_day_event])
    build.rebuild_days(warehouse, export_df, [BASE_DATE])
    assert_marts_match_full_build(warehouse, [*restated_rows, next_day_event])


def test_superseded_notice_is_ignored_even_for_emptied_partition(
    spark, feed, warehouse
):
    original_rows = [make_event(day=offset_date(offset)) for offset in range(3)]
    build.backfill(
        warehouse, export(spark, original_rows), Period(BASE_DATE, offset_date(2))
    )
    dates_by_notice_id = {
        1: offset_date(1),
        2: offset_date(1),
        3: offset_date(2),
        4: offset_date(2),
    }
    restated_rows = [
        make_event(
            "purchase",
            dates_by_notice_id[notice_id],
            amount=notice_id,
            notice_id=notice_id,
        )
        for notice_id in (1, 3, 4)
    ]

    def write_notices(*notice_ids):
        notices = [
            (
                notice_id,
                f"{dates_by_notice_id[notice_id]:%Y%m%d}",
                moment(BASE_DATE),
                None,
            )
            for notice_id in notice_ids
        ]
        write_feed_file(feed, notices, "restatement_notices")

    def run_stream():
        run_notices(feed, warehouse, original_rows, restated_rows)

    write_notices(2, 3)
    run_stream()
    write_notices(1, 4)
    with stopped_after_writing("applied_notices"):
        run_stream()
    run_stream()
    assert_marts_match_full_build(warehouse, [original_rows[0], restated_rows[-1]])
    assert collect_sorted_tuples(
        mart_with_notices(warehouse, CHANNEL_MART), "date", "notice_id"
    ) == [(BASE_DATE, None), (offset_date(2), 4)]


@pytest.mark.parametrize("last_written", ["received_rows", "distinct_events"])
def test_deduplicates_on_all_columns_except_landed_at(
    spark, feed, tmp_path, last_written
):
    param_a = make_event_param("a", int_value=1)
    param_b = make_event_param("b")
    distinct_rows = [
        make_event("purchase", amount=4),
        *(
            make_event(event_params=params)
            for params in ([param_a, param_b], [param_b, param_a], [], [None], None)
        ),
        *(
            make_event(place=location)
            for location in (
                None,
                (None, None, None),
                ("", None, None),
                (None, "", None),
            )
        ),
    ]
    duplicate_rows = [
        {**row, "landed_at": moment(offset_date(90))} for row in distinct_rows
    ]
    deduplicated_export = DeduplicatedExport(spark, str(tmp_path / "copy"))
    write_feed_file(
        feed,
        [*distinct_rows[:4], distinct_rows[0], make_event(table_suffix=INTRADAY_TABLE)],
    )
    deduplicated_export.follow(feed).awaitTermination()
    write_feed_file(feed, duplicate_rows + distinct_rows[4:])
    with stopped_after_writing(last_written):
        deduplicated_export.follow(feed).awaitTermination()
    deduplicated_export.follow(feed).awaitTermination()

    assert_same_rows(
        deduplicated_export.events.read().drop("fingerprint", "batch"),
        export(spark, distinct_rows),
    )
    assert collect_sorted_tuples(deduplicated_export.daily_report()) == [
        (BASE_DATE, 21, 10, 1, 4.0)
    ]


def test_events_arriving_after_refresh_window_are_routed_as_late(spark, feed, tmp_path):
    last_refresh_at = moment(offset_date(4), 9)
    routed_export = RoutedExport(spark, str(tmp_path / "routed"))

    def run_and_collect_report():
        routed_export.follow(feed).awaitTermination()
        return collect_sorted_tuples(routed_export.daily_report().drop("last_late_at"))

    write_feed_file(
        feed,
        [
            make_event(landed_at=last_refresh_at - timedelta(microseconds=1)),
            make_event(table_suffix=INTRADAY_TABLE),
        ],
    )
    assert run_and_collect_report() == [(BASE_DATE, 1, 0, 0.0, False)]
    write_feed_file(feed, [make_event("purchase", amount=7, landed_at=last_refresh_at)])
    write_feed_file(
        feed,
        [make_event(day=offset_date(1), sid=None, landed_at=moment(offset_date(20)))],
    )
    with stopped_after_writing("routed_events"):
        run_and_collect_report()
    assert (
        run_and_collect_report()
        == run_and_collect_report()
        == [(BASE_DATE, 1, 1, 7.0, True), (offset_date(1), 0, 1, 0.0, False)]
    )
    assert routed_export.days_to_rebuild() == [BASE_DATE]
    assert routed_export.days_to_rebuild(landed_since=moment(offset_date(5))) == []


def test_hourly_metrics_include_late_events_regardless_of_session_time_zone(
    spark, feed, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    response = HourlyResponse(spark, str(tmp_path / "hourly"))
    seconds_to_midnight = 12 * 3600

    def make_intraday_event(name, offset_seconds, **fields):
        return make_event(
            name, at=offset_seconds, sid=None, table_suffix=INTRADAY_TABLE, **fields
        )

    write_feed_file(
        feed,
        [
            make_intraday_event("session_start", 0),
            make_intraday_event("page_view", seconds_to_midnight),
            make_intraday_event("x", None),
            make_event(),
        ],
    )
    response.follow(feed, make_city_map(spark)).awaitTermination()
    write_feed_file(feed, [make_intraday_event("purchase", 3599, amount=1.005)])
    with stopped_after_writing("hourly_response"):
        response.follow(feed, make_city_map(spark)).awaitTermination()
    response.follow(feed, make_city_map(spark)).awaitTermination()

    view_df = response.view(
        make_df(spark, "flights", [(1, None, BASE_DATE, BASE_DATE, ["A"], ["B"])])
    )
    assert collect_sorted_tuples(
        view_df.withColumn("hour_start", F.unix_seconds("hour_start"))
    ) == [
        (moment(BASE_DATE, 12).timestamp(), "A", 2, 1, 1, 1.01, True),
        (moment(offset_date(1)).timestamp(), "A", 1, 0, 0, 0.0, False),
    ]
