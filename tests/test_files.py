"""Tests for table storage and CSV and JSON I/O. All malformed input here is synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regionlift.functions.dates import Period
from regionlift.plans.flight_exchange import FlightStore
from regionlift.plans.ingest import ExtractStore
from regionlift.plans.restate import apply_restatements
from regionlift.runtime import shared_folder
from regionlift.sources import flight_files
from regionlift.sources.csv_files import read_csv, write_csv
from regionlift.sources.export import open_shards, shard_store
from regionlift.sources.folders import list_children
from regionlift.sources.tables import PartitionedTable, Table
from tests.builders import (
    BASE_DATE,
    offset_date,
    make_event,
    export,
    make_df,
    moment,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, list_parquet_files

COUNTS_SCHEMA = "day date, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    counts_table = PartitionedTable(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "day"
    )
    counts_table.replace(
        make_df(
            spark, COUNTS_SCHEMA, [(offset_date(offset), offset) for offset in range(3)]
        )
    )
    return counts_table


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, table):
    untouched_files = list_parquet_files(f"{table.path}/day={BASE_DATE}")
    reordered_df = make_df(
        spark, "n bigint, day date", [(10, offset_date(1)), (99, BASE_DATE)]
    )
    table.replace_partitions(
        reordered_df, [offset_date(1), offset_date(2), offset_date(3)]
    )
    assert collect_sorted_tuples(table.read()) == [(BASE_DATE, 0), (offset_date(1), 10)]
    assert list_parquet_files(f"{table.path}/day={BASE_DATE}") == untouched_files
    assert collect_sorted_tuples(
        spark.read.parquet(table.path), "day", "n"
    ) == collect_sorted_tuples(table.read())


@pytest.mark.parametrize("condition", ["false", "n < 0"])
def test_replace_with_empty_dataframe_truncates_table(spark, table, condition):
    table.replace(
        spark.range(5)
        .select(F.lit(BASE_DATE).alias("day"), F.col("id").alias("n"))
        .distinct()
        .filter(condition)
    )
    assert table.read().isEmpty()


def test_failed_write_preserves_existing_rows(spark, table):
    original_rows = collect_sorted_tuples(table.read())
    failing_df = spark.range(5).select(
        F.lit(BASE_DATE).alias("day"), F.raise_error("lost").cast("long").alias("n")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == original_rows


def test_read_raises_after_interrupted_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), COUNTS_SCHEMA).read()


def test_open_shards_reads_only_daily_shards_in_period(spark, tmp_path):
    store = shard_store(spark, str(tmp_path))
    rows = [
        *(make_event(day=offset_date(offset)) for offset in (-1, 0, 2, 3)),
        make_event(table_suffix="intraday_20250610"),
    ]
    store.replace(export(spark, rows))
    period_df = open_shards(spark, store.path, Period(BASE_DATE, offset_date(2)))
    assert {Path(file).parent.name[-8:] for file in period_df.inputFiles()} == {
        "20250610",
        "20250612",
    }
    assert_same_rows(period_df, export(spark, rows[1:3]))


def test_restatements_overwrite_add_and_clear_shards_idempotently(spark, tmp_path):
    store = shard_store(spark, str(tmp_path))
    store.replace(
        export(
            spark, [make_event("original", offset_date(offset)) for offset in range(3)]
        )
    )
    untouched_files = list_parquet_files(f"{store.path}/table_suffix=20250610")
    notice_dates = {
        1: offset_date(1),
        2: offset_date(1),
        3: offset_date(2),
        4: offset_date(3),
    }
    notices = [
        (notice_id, f"{day:%Y%m%d}", moment(day), None)
        for notice_id, day in notice_dates.items()
    ]
    restated_events = [
        make_event(
            f"notice {notice_id}",
            notice_dates.get(notice_id, BASE_DATE),
            notice_id=notice_id,
        )
        for notice_id in (1, 2, 4, 99)
    ]
    input_dfs = make_df(spark, "restated_events", restated_events), make_df(
        spark, "restatement_notices", notices
    )
    for _ in range(2):
        apply_restatements(store, *input_dfs)
        assert collect_sorted_tuples(store.read(), "table_suffix", "event_name") == [
            ("20250610", "original"),
            ("20250611", "notice 2"),
            ("20250613", "notice 4"),
        ]
    assert list_parquet_files(f"{store.path}/table_suffix=20250610") == untouched_files


def test_csv_round_trips_special_characters_and_overwrites_only_target_export(
    spark, tmp_path
):
    names = ["a,b", 'say "hi"', '"', '""', " padded ", "", None, "null", "Évry", "#"]
    names += ["two\nlines", "cr\r\nlf", "cr\ralone", "back\\"]
    rows = [
        (BASE_DATE, name, None if name else 0.1 + 0.2, 4e12 + 0.01) for name in names
    ]
    cities_df = make_df(
        spark, "month date, city string, aov double, revenue double", rows
    )
    (tmp_path / "notes.txt").write_text("keep")
    write_csv(cities_df.withColumn("city", F.lit("earlier")), str(tmp_path), "cities")
    path = write_csv(cities_df, str(tmp_path), "cities")
    assert collect_sorted_tuples(
        read_csv(spark, path, cities_df.schema)
    ) == collect_sorted_tuples(cities_df)
    assert (tmp_path / "notes.txt").exists()
    assert all(
        file.read_text().startswith("month,city,aov,revenue\n2025-06-10,")
        for file in Path(path).glob("*.csv")
    )


def test_write_csv_rejects_path_traversal_in_export_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name"):
        write_csv(spark.range(1), str(tmp_path), "..")


def test_write_csv_refuses_to_overwrite_table_with_same_name(spark, tmp_path, table):
    with pytest.raises(ValueError, match="Will not replace"):
        write_csv(spark.range(1), str(tmp_path), "counts")
    assert table.read().count() == 3


def test_reloading_extracts_adds_only_new_lines(spark, tmp_path):
    valid_line = json.dumps(
        {
            "event_date": "20250610",
            "event_timestamp": "12",
            "event_name": 5,
            "geo": {"city": "É"},
        }
    )
    lines = [
        (1, "a", valid_line),
        (2, "a", valid_line),
        (3, "a", valid_line[:-1]),
        (4, "a", '{"event_date": 20250610}'),
        (5, "b", None),
    ]
    store = ExtractStore(spark, str(tmp_path))
    store.load(make_df(spark, "export_lines", lines))
    store.load(make_df(spark, "export_lines", [*lines, (6, "b", valid_line)]))
    assert collect_sorted_tuples(
        store.events.read(),
        "line_id",
        "event_date",
        "event_timestamp",
        "event_name",
        "geo.city",
    ) == [(line_id, "20250610", 12, None, "É") for line_id in (1, 2, 6)]
    assert collect_sorted_tuples(
        store.quarantine.read(), "line_id", "file_name", "line", "status"
    ) == [
        (*lines[2], "malformed"),
        (*lines[3], "bad_date"),
        (*lines[4], "malformed"),
    ]


def test_flights_merge_idempotently_and_round_trip_through_json(spark, tmp_path):
    def make_flight(flight_id, name, **overrides):
        arms = {"test": ["A", None, "A"], "control": ["B"]}
        return {
            "id": flight_id,
            "name": name,
            "start": "2025-05-01",
            "end": "2025-05-09",
            **arms,
            **overrides,
        }

    latest_flights = [
        make_flight(1, 'Ne"wér'),
        make_flight(3, "bad", end="2025-02-30"),
        make_flight("4", ""),
    ]
    files = [
        (1, moment(offset_date(1)), json.dumps(latest_flights)),
        (2, moment(BASE_DATE), json.dumps([make_flight(1, "older")])),
        (3, moment(BASE_DATE), '[{"id": 5'),
    ]
    invalid_flight = (2, None, None, BASE_DATE, [], None)
    store = FlightStore(spark, str(tmp_path))
    for _ in range(2):
        store.start_with(
            make_df(
                spark,
                "flights",
                [(1, "stored", BASE_DATE, BASE_DATE, ["X"], ["Y"]), invalid_flight],
            )
        )
        store.merge(make_df(spark, "flight_files", files))
        assert collect_sorted_tuples(store.flights()) == [
            (
                1,
                'Ne"wér',
                date(2025, 5, 1),
                date(2025, 5, 9),
                ["A", None, "A"],
                ["B"],
                1,
            ),
            (*invalid_flight, None),
        ]
    assert collect_sorted_tuples(
        store.revisions.read([1]), "flight_id", "flight_name"
    ) == [(1, "stored"), (2, None)]
    assert collect_sorted_tuples(
        store.rejects.read(), "file_id", "position", "reason"
    ) == [
        (1, 1, "bad_dates"),
        (1, 2, "no_id"),
        (3, None, "unreadable_file"),
    ]

    stored_df = store.flights().drop("file_id")
    round_trip_df = flight_files.parse_files(
        flight_files.read_files(spark, store.export())
    )
    assert collect_sorted_tuples(
        round_trip_df, *stored_df.columns
    ) == collect_sorted_tuples(stored_df)


def test_extract_load_keeps_last_value_for_duplicate_json_keys(spark, tmp_path):
    prefix = '{"event_date":"20250601","event_name":"a"'
    lines = [
        f'{prefix},"event_name":"b"}}',
        f'{prefix},"x":1,"x":2}}',
        f'{prefix},"x":{{"y":1,"y":2}}}}',
        f"{prefix}}} junk",
    ]
    staged_before = set(list_children(spark, shared_folder(spark)))
    store = ExtractStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            "export_lines",
            [(line_id, "file", line) for line_id, line in enumerate(lines)],
        )
    )
    expected = [
        (0, "loaded", "b"),
        (1, "loaded", "a"),
        (2, "loaded", "a"),
        (3, "malformed", None),
    ]
    assert (
        collect_sorted_tuples(store.outcomes(), "line_id", "status", "event_name")
        == expected
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert set(list_children(spark, shared_folder(spark))) == staged_before


def test_flight_merge_accepts_duplicate_json_keys(spark, tmp_path):
    common_fields = (
        '"start":"2025-06-01","end":"2025-06-02","test":["A"],"control":["B"]'
    )
    body = f'[{{"id":1,{common_fields}}},{{"id":2,"name":"old","name":"new","note":"a","note":"b",{common_fields}}}]'
    store = FlightStore(spark, str(tmp_path))
    store.merge(make_df(spark, "flight_files", [(1, moment(BASE_DATE), body)]))
    assert collect_sorted_tuples(store.flights(), "flight_id", "flight_name") == [
        (1, None),
        (2, "new"),
    ]
