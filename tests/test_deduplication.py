"""The deduplication stream shuffles each event once and keeps task sizes bounded regardless of batch skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regionlift.operators.day_layout import count_by_day, plan_day_layout
from regionlift.sources.tables import AppendTable
from regionlift.streaming.deduplication import DeduplicatedExport
from regionlift.streaming.feed import Feed
from tests.builders import (
    BASE_DATE,
    offset_date,
    make_event,
    export,
    moment,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.task_sizes import get_max_partition_rows, make_small_partition_session
from tests.writes import capture_write_plans

# Target events per task under the `make_small_partition_session` settings.
EVENTS_PER_TASK = 32


@pytest.fixture
def copy(spark, tmp_path):
    return DeduplicatedExport(
        make_small_partition_session(spark), str(tmp_path / "copy")
    )


@pytest.fixture
def send(spark, tmp_path, copy):
    def append_and_process(rows):
        feed = Feed(str(tmp_path / "feed"))
        export(spark, rows).write.mode("append").parquet(feed.folder)
        copy.follow(feed).awaitTermination()

    return append_and_process


def make_redelivered_events(rows):
    return [{**row, "landed_at": moment(offset_date(90))} for row in rows]


def assert_stored_events_equal(copy, expected_rows):
    assert_same_rows(
        copy.events.read().drop("fingerprint", "batch"),
        export(copy.spark, expected_rows),
    )


def count_rows_per_file(table: AppendTable) -> list[tuple[str, int]]:
    files_df = table.read().select("event_date", F.input_file_name().alias("file"))
    return collect_sorted_tuples(
        files_df.groupBy("event_date", "file").count(), "event_date", "count"
    )


def test_incoming_events_and_stored_fingerprints_are_each_shuffled_once(
    copy, send, monkeypatch
):
    # In production, the stored fingerprints are too large to broadcast.
    copy.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [make_event(at=second) for second in range(8)]
    send(rows[:5])
    plans = capture_write_plans(monkeypatch)
    send(make_redelivered_events(rows) + rows[5:])

    assert len(re.findall(r"\bExchange ", plans["distinct_events"])) == 2
    assert plans["distinct_events"].count("sha2(") == 1
    assert_stored_events_equal(copy, rows)


def test_splits_skewed_day_across_tasks_without_fragmenting_small_days(copy, send):
    skewed_rows = [
        make_event(user="robot", at=second) for second in range(10 * EVENTS_PER_TASK)
    ]
    small_day_rows = [
        make_event(day=offset_date(day), at=second)
        for day in range(1, 9)
        for second in range(8)
    ]
    send(make_redelivered_events(skewed_rows[::9]) + small_day_rows + skewed_rows)

    file_row_counts = count_rows_per_file(copy.events)
    files_per_day = Counter(day for day, _ in file_row_counts)
    assert files_per_day.pop(f"{BASE_DATE:%Y%m%d}") >= 10
    assert max(files_per_day.values()) <= 2
    assert max(row_count for _, row_count in file_row_counts) < 2 * EVENTS_PER_TASK

    send(
        [*make_redelivered_events(skewed_rows[::2] + small_day_rows), make_event(at=-1)]
    )
    assert_stored_events_equal(copy, [*skewed_rows, *small_day_rows, make_event(at=-1)])


def test_identical_timestamps_do_not_cause_partition_skew(spark, copy, send):
    duplicate_rows = [make_event("purchase", amount=2)] * (4 * EVENTS_PER_TASK)
    null_ts_rows = [
        make_event(day=offset_date(1), user=f"visitor {n}", at=None)
        for n in range(4 * EVENTS_PER_TASK)
    ]
    regular_rows = [
        make_event(day=offset_date(2), at=second)
        for second in range(4 * EVENTS_PER_TASK)
    ]
    events_df = export(copy.spark, duplicate_rows + null_ts_rows + regular_rows)
    layout = plan_day_layout(copy.spark, (count_by_day(events_df), 256))
    assert_same_rows(
        layout.others(events_df), export(spark, duplicate_rows + null_ts_rows)
    )
    assert get_max_partition_rows(layout.deal(events_df)) < 2 * EVENTS_PER_TASK

    send([duplicate_rows[0], null_ts_rows[0], regular_rows[0]])
    send(duplicate_rows + null_ts_rows + regular_rows)
    assert_stored_events_equal(copy, [duplicate_rows[0], *null_ts_rows, *regular_rows])
    assert collect_sorted_tuples(copy.daily_report())[0] == (
        BASE_DATE,
        len(duplicate_rows) + 1,
        1,
        1,
        2.0,
    )


def test_handles_nulls_duplicates_and_empty_batches_without_data_loss(copy, send):
    edge_cases = [
        make_event(at=None),
        make_event(user=None),
        make_event(user=""),
        make_event(user=None, at=None, sid=None, place=None),
    ]
    null_date_row = make_event(event_date=None)
    send([make_event(table_suffix="intraday_20250610")])
    assert collect_sorted_tuples(copy.daily_report()) == []

    send(
        [
            *make_redelivered_events(edge_cases),
            *edge_cases,
            null_date_row,
            null_date_row,
        ]
    )
    send(make_redelivered_events(edge_cases))
    assert_stored_events_equal(copy, [*edge_cases, null_date_row])
    assert collect_sorted_tuples(copy.daily_report()) == [(BASE_DATE, 12, 4, 0, 0.0)]
