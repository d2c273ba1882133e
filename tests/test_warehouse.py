"""Tests for the jobs that build and maintain warehouse tables, including reruns after interruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from regionlift.functions.dates import Period
from regionlift.operators.marts import CHANNEL_MART, LOCATION_MART
from regionlift.operators.sketches import VISITOR_SUMMARIES, estimate_visitors_in_period
from regionlift.plans import build
from regionlift.plans.relabel import relabel_history
from regionlift.plans.repair import repair_stale_days, find_stale_days
from regionlift.plans.top_up import IncrementalRefresh
from regionlift.plans.warehouse import Warehouse
from regionlift.streaming.feed import Feed
from regionlift.streaming.sessions import maintain_warehouse
from tests.builders import (
    BURFORD,
    CITY_MAP,
    DALE,
    BASE_DATE,
    make_city_map,
    offset_date,
    make_event,
    export,
    moment,
    collect_sorted_tuples,
)
from tests.comparing import assert_marts_match_full_build, list_parquet_files
from tests.stopping import stopped_before_writing

# Ann visits Ashford on each of the seven days before `BASE_DATE`; two of those days also have events in other cities.
HISTORICAL_EVENTS = [
    *(make_event(day=offset_date(offset)) for offset in range(-7, 0)),
    make_event("purchase", offset_date(-6), sid=2, place=BURFORD, amount=10),
    make_event(day=offset_date(-6), user="bo", place=DALE),
    make_event(day=offset_date(-2), user="cy", place=BURFORD),
]
UPDATED_CITY_MAP = [CITY_MAP[0], ("North", "Burford", "A", 52.0, 0.0)]


def unused(*_):
    raise AssertionError("This mode must not open that input.")


def build_warehouse(warehouse, events, since=offset_date(-7), keep_sessions=False):
    source_df = export(warehouse.spark, events)
    city_map_df = make_city_map(warehouse.spark)
    build.run(
        warehouse,
        lambda _: source_df,
        lambda: city_map_df,
        BASE_DATE,
        since=since,
        keep_sessions=keep_sessions,
    )


def list_partition_files(warehouse, *days):
    return {
        file
        for file in list_parquet_files(warehouse.root)
        if any(f"={day}/" in file for day in days)
    }


@pytest.fixture
def keep_sessions():
    return True


@pytest.fixture
def warehouse(spark, tmp_path, keep_sessions):
    warehouse = Warehouse(spark, str(tmp_path / "new" / "warehouse"))
    build_warehouse(warehouse, HISTORICAL_EVENTS, keep_sessions=keep_sessions)
    return warehouse


@pytest.mark.parametrize("keep_sessions", [True, False])
def test_backfill_ends_yesterday_and_overwrites_existing_marts(
    warehouse, keep_sessions
):
    included_events = [
        make_event(day=offset_date(-3), user="dee"),
        make_event(day=offset_date(-1), user="dee"),
    ]
    excluded_events = [
        make_event(day=offset_date(-4)),
        make_event(),
        make_event(day=offset_date(-1), table_suffix="intraday_20250609"),
    ]
    with stopped_before_writing(CHANNEL_MART.name):
        build_warehouse(
            warehouse, included_events + excluded_events, since=offset_date(-3)
        )
    assert warehouse.mart(CHANNEL_MART).read().count() == len(HISTORICAL_EVENTS)
    build_warehouse(warehouse, included_events + excluded_events, since=offset_date(-3))
    assert_marts_match_full_build(warehouse, included_events)
    assert warehouse.sessions.read_or_empty().count() == (
        len(included_events) if keep_sessions else 0
    )


def test_marts_have_one_clustered_file_per_partition_and_can_be_registered_in_catalog(
    spark, warehouse
):
    (file,) = list_parquet_files(f"{warehouse.root}/geo_daily/date={offset_date(-6)}")
    assert pq.ParquetFile(Path(file)).read()["tv_region"].to_pylist() == [
        "A",
        "B",
        "UK - Other",
    ]

    warehouse.register("shop")
    build.refresh(warehouse, export(spark, [make_event()]), BASE_DATE)
    assert collect_sorted_tuples(
        spark.table("shop.geo_daily")
    ) == collect_sorted_tuples(warehouse.mart(LOCATION_MART).read())
    assert collect_sorted_tuples(spark.table("shop.tv_region_map")) == CITY_MAP
    with pytest.raises(ValueError, match="cannot name"):
        warehouse.register("shop; DROP")


def test_map_only_takes_precedence_and_next_refresh_relabels_only_its_window(
    spark, warehouse
):
    files_before = list_partition_files(warehouse, *warehouse.stored_days())
    build.run(
        warehouse,
        unused,
        lambda: make_city_map(spark, UPDATED_CITY_MAP),
        BASE_DATE,
        map_only=True,
        refresh_only=True,
    )
    assert collect_sorted_tuples(warehouse.territory_map.read()) == UPDATED_CITY_MAP
    assert list_partition_files(warehouse, *warehouse.stored_days()) == files_before

    build.run(
        warehouse,
        lambda _: export(spark, HISTORICAL_EVENTS),
        unused,
        BASE_DATE,
        refresh_only=True,
    )
    burford_df = warehouse.mart(LOCATION_MART).read().filter("city = 'Burford'")
    assert collect_sorted_tuples(burford_df, "date", "tv_region") == [
        (offset_date(-6), "B"),
        (offset_date(-2), "A"),
    ]


@pytest.mark.parametrize("keep_sessions", [True, False])
def test_refresh_replaces_five_day_window_and_all_later_partitions(spark, warehouse):
    build.rebuild_days(
        warehouse, export(spark, [make_event(day=offset_date(3))]), [offset_date(3)]
    )
    pre_window_files = list_partition_files(
        warehouse, offset_date(-7), offset_date(-6), offset_date(-5)
    )
    retained_events = [
        event
        for event in HISTORICAL_EVENTS
        if event["event_date"] != f"{offset_date(-2):%Y%m%d}"
    ]
    in_window_events = [make_event(day=offset_date(-4), user="late"), make_event()]
    out_of_window_events = [
        make_event(day=offset_date(-5), user="too late"),
        make_event(day=offset_date(1)),
    ]
    for _ in range(2):
        build.refresh(
            warehouse,
            export(spark, retained_events + in_window_events + out_of_window_events),
            BASE_DATE,
        )
        assert_marts_match_full_build(warehouse, retained_events + in_window_events)
    assert (
        list_partition_files(
            warehouse, offset_date(-7), offset_date(-6), offset_date(-5)
        )
        == pre_window_files
    )


def test_scheduled_refresh_includes_only_events_landed_before_9am(spark, warehouse):
    on_time_event = make_event(user="bo", landed_at=moment(BASE_DATE, 8, 59))
    late_event = make_event(user="cy", landed_at=moment(BASE_DATE, 9))
    build.scheduled_refresh(
        warehouse,
        export(spark, [*HISTORICAL_EVENTS, on_time_event, late_event]),
        BASE_DATE,
    )
    assert_marts_match_full_build(warehouse, [*HISTORICAL_EVENTS, on_time_event])


def test_interrupted_refresh_fails_reconciliation_until_rerun(spark, warehouse):
    events = [
        *HISTORICAL_EVENTS,
        make_event(day=offset_date(-7), user="late"),
        make_event(place=BURFORD),
    ]
    with stopped_before_writing(CHANNEL_MART.name):
        build.refresh(warehouse, export(spark, events), BASE_DATE, days=7)
    assert set(
        collect_sorted_tuples(
            warehouse.reconciliation().filter("NOT agree"), "date", "tv_region"
        )
    ) == {
        (offset_date(-7), "A"),
        (BASE_DATE, "B"),
    }
    build.refresh(warehouse, export(spark, events), BASE_DATE, days=7)
    assert_marts_match_full_build(warehouse, events)


def test_refresh_requires_stored_territory_map(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tv_region_map"):
        build.refresh(
            Warehouse(spark, str(tmp_path)), export(spark, HISTORICAL_EVENTS), BASE_DATE
        )


@pytest.mark.parametrize(
    "table", ["session_updates", CHANNEL_MART.name, LOCATION_MART.name]
)
def test_relabel_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, warehouse, table
):
    unaffected_files = list_partition_files(warehouse, offset_date(-7), offset_date(-1))
    session_files = list_parquet_files(warehouse.sessions.base.path)
    with stopped_before_writing(table):
        relabel_history(warehouse, make_city_map(spark, UPDATED_CITY_MAP))
    assert relabel_history(warehouse, make_city_map(spark, UPDATED_CITY_MAP)) == [
        offset_date(-6),
        offset_date(-2),
    ]
    assert_marts_match_full_build(warehouse, HISTORICAL_EVENTS, UPDATED_CITY_MAP)
    assert relabel_history(warehouse, make_city_map(spark, UPDATED_CITY_MAP)) == []
    assert (
        list_partition_files(warehouse, offset_date(-7), offset_date(-1))
        == unaffected_files
    )
    assert list_parquet_files(warehouse.sessions.base.path) == session_files


@pytest.mark.parametrize("keep_sessions", [False])
def test_relabel_and_streaming_require_stored_sessions(spark, warehouse, tmp_path):
    build.refresh(warehouse, export(spark, HISTORICAL_EVENTS), BASE_DATE)
    with pytest.raises(FileNotFoundError, match="2025-06-04, 2025-06-08"):
        relabel_history(warehouse, make_city_map(spark, UPDATED_CITY_MAP))
    assert collect_sorted_tuples(warehouse.territory_map.read()) == CITY_MAP
    with pytest.raises(ValueError, match="no sessions"):
        maintain_warehouse(Feed(str(tmp_path)), warehouse)
    assert_marts_match_full_build(warehouse, HISTORICAL_EVENTS)


@pytest.mark.parametrize("table", ["sessions", CHANNEL_MART.name])
def test_repair_detects_late_corrected_and_deleted_events_and_recovers_from_interruption(
    spark, warehouse, table
):
    corrected_event = make_event(
        "purchase", offset_date(-6), sid=2, place=BURFORD, amount=10.000001
    )
    events = [
        *HISTORICAL_EVENTS[1:7],
        corrected_event,
        *HISTORICAL_EVENTS[8:],
        make_event(day=offset_date(-5)),
        make_event(day=offset_date(-3), sid=None),
    ]
    source_df = export(spark, events)
    period = Period(offset_date(-9), BASE_DATE)
    with stopped_before_writing(table):
        repair_stale_days(warehouse, source_df, period)
    assert repair_stale_days(warehouse, source_df, period) == [
        offset_date(-7),
        offset_date(-6),
        offset_date(-5),
    ]
    assert_marts_match_full_build(warehouse, events)
    assert find_stale_days(warehouse, source_df, period) == []


@pytest.mark.parametrize("keep_sessions", [True, False])
def test_repair_detects_changed_labels_and_stale_mart_after_interrupted_refresh(
    spark, warehouse
):
    relocated_event = make_event(day=offset_date(-7), place=DALE)
    retagged_event = make_event(day=offset_date(-6), touch=("x", None, None))
    events = [
        relocated_event,
        retagged_event,
        *HISTORICAL_EVENTS[2:],
        make_event("purchase", offset_date(-1), amount=50),
    ]
    with stopped_before_writing(CHANNEL_MART.name):
        build.refresh(warehouse, export(spark, events), BASE_DATE)
    repaired_days = repair_stale_days(
        warehouse, export(spark, events), Period(offset_date(-7), BASE_DATE)
    )
    assert repaired_days == [offset_date(-7), offset_date(-6), offset_date(-1)]
    assert_marts_match_full_build(warehouse, events)


def test_refresh_updates_stored_visitor_summaries(spark, warehouse):
    summaries = warehouse.mart(VISITOR_SUMMARIES)
    summaries.replace(VISITOR_SUMMARIES.build(warehouse.sessions.read()))
    build.refresh(
        warehouse, export(spark, [*HISTORICAL_EVENTS, make_event(user="")]), BASE_DATE
    )
    assert collect_sorted_tuples(
        estimate_visitors_in_period(
            summaries.read(), Period(offset_date(-6), BASE_DATE)
        )
    ) == [
        ("(all)", 10, 4),
        ("A", 7, 2),
        ("B", 2, 2),
        ("UK - Other", 1, 1),
    ]


@pytest.mark.parametrize("keep_sessions", [False])
def test_intraday_rows_are_provisional_until_replaced_by_daily_shard(spark, warehouse):
    intraday_event = make_event(
        "purchase",
        amount=1,
        table_suffix="intraday_20250610",
        landed_at=moment(BASE_DATE, 13),
    )
    late_event = make_event(
        "purchase", offset_date(-1), amount=9, landed_at=moment(BASE_DATE, 12)
    )
    source_df = export(
        spark,
        [
            *HISTORICAL_EVENTS,
            intraday_event,
            late_event,
            make_event("purchase", amount=2),
        ],
    )
    incremental_refresh = IncrementalRefresh(warehouse)

    def collect_recent_revenue():
        recent_df = incremental_refresh.stacked_marts().filter(
            f"mart = 'geo_channel_daily' AND date >= '{offset_date(-1)}'"
        )
        return sorted(
            collect_sorted_tuples(recent_df, "date", "revenue", "provisional")
        )

    assert incremental_refresh.run(source_df, moment(BASE_DATE, 18)) == [BASE_DATE]
    assert collect_recent_revenue() == [
        (offset_date(-1), 0.0, False),
        (BASE_DATE, 1.0, True),
    ]
    with stopped_before_writing(CHANNEL_MART.name):
        incremental_refresh.run(source_df, moment(offset_date(1), 18))
    assert collect_recent_revenue()[1] == (BASE_DATE, 1.0, True)
    assert incremental_refresh.run(source_df, moment(offset_date(1), 18)) == [BASE_DATE]
    assert incremental_refresh.run(source_df, moment(offset_date(1), 18)) == []
    assert collect_recent_revenue() == [
        (offset_date(-1), 0.0, False),
        (BASE_DATE, 2.0, False),
    ]
