"""Test that task count scales with input volume while task size stays bounded."""

from collections import Counter
from pathlib import Path

import pytest

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.plans import build
from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import shuffle_partitions
from tests.builders import (
    BASE_DATE,
    HOME_COUNTRY,
    make_city_map,
    offset_date,
    make_event,
    make_sessions,
    collect_sorted_tuples,
)
from tests.comparing import assert_marts_match_full_build, list_parquet_files
from tests.task_sizes import (
    ROWS_PER_FILE,
    get_max_partition_rows,
    make_small_partition_session,
    write_export,
    write_small_files,
)


@pytest.mark.parametrize("files", [10, 30])
def test_events_per_task_stay_bounded_as_export_grows(spark, tmp_path, files):
    write_export(tmp_path / "web_events.parquet", files)
    for read_events in (
        Dataset.export,
        lambda dataset: dataset.shards(Period(BASE_DATE, BASE_DATE)),
    ):
        dataset = Dataset(make_small_partition_session(spark), str(tmp_path))
        assert get_max_partition_rows(read_events(dataset)) == ROWS_PER_FILE
        assert shuffle_partitions(dataset.spark) >= files
    assert (
        collect_sorted_tuples(dataset.sessions(territories=False), "n_events")
        == [(files,)] * ROWS_PER_FILE
    )


def test_small_export_leaves_spark_config_unchanged(spark, tmp_path):
    write_export(tmp_path / "web_events.parquet", 10)
    spark_session = spark.newSession()
    original_conf = spark_session.conf.getAll
    Dataset(spark_session, str(tmp_path)).export()
    assert spark_session.conf.getAll == original_conf


def test_stricter_partition_settings_are_preserved(spark, tmp_path):
    write_export(tmp_path / "web_events.parquet", 10)
    spark_session = make_small_partition_session(spark)
    stricter_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.shuffle.partitions": "500",
    }
    for key, value in stricter_conf.items():
        spark_session.conf.set(key, value)
    Dataset(spark_session, str(tmp_path)).export()
    assert {key: spark_session.conf.get(key) for key in stricter_conf} == stricter_conf


def test_stored_sessions_are_read_in_small_partitions(spark, tmp_path):
    rows = [
        make_event(day=offset_date(day), user=f"visitor {n}")
        for day in range(20)
        for n in range(ROWS_PER_FILE)
    ]
    Warehouse(spark, str(tmp_path)).sessions.replace(make_sessions(spark, rows))
    sessions_df = Warehouse(
        make_small_partition_session(spark), str(tmp_path)
    ).sessions.read()
    assert (get_max_partition_rows(sessions_df), sessions_df.count()) == (
        ROWS_PER_FILE,
        len(rows),
    )


def test_restated_events_are_read_in_small_partitions_when_export_is_small(
    spark, tmp_path
):
    rows = [
        make_event(user=f"visitor {n}", notice_id=1) for n in range(20 * ROWS_PER_FILE)
    ]
    dataset = Dataset(
        make_small_partition_session(spark),
        write_small_files(tmp_path, web_events=[make_event()], restated_events=rows),
    )
    dataset.export()
    restated_df = dataset.table("restated_events")
    assert (get_max_partition_rows(restated_df), restated_df.count()) == (
        ROWS_PER_FILE,
        len(rows),
    )


@pytest.mark.parametrize("days", [20, 60])
@pytest.mark.parametrize("refresh_only", [False, True])
def test_mart_partitions_per_write_task_stay_bounded_as_export_grows(
    spark, tmp_path, days, refresh_only
):
    rows = [
        make_event(
            day=offset_date(day),
            user=f"visitor {n}",
            place=(HOME_COUNTRY, "North", f"town {n}"),
        )
        for day in range(-days, 0)
        for n in range(ROWS_PER_FILE)
    ]
    dataset = Dataset(
        make_small_partition_session(spark),
        write_small_files(tmp_path, web_events=rows),
    )
    warehouse = Warehouse(dataset.spark, str(tmp_path / "warehouse"))
    build.store_map(warehouse, make_city_map(dataset.spark))
    if refresh_only:
        build.refresh(warehouse, dataset.export(), BASE_DATE, days)
    else:
        build.backfill(
            warehouse,
            dataset.export(),
            Period(offset_date(-days), BASE_DATE),
            keep_sessions=False,
        )

    assert_marts_match_full_build(warehouse, rows)
    for mart in warehouse.marts:
        # Spark's part-file number identifies the write task. Dates are hash-partitioned, so a few may share a task.
        days_by_task = Counter(
            Path(file).name.split("-")[1]
            for file in list_parquet_files(warehouse.mart(mart).path)
        )
        assert days_by_task.total() == days
        assert max(days_by_task.values()) <= 4
