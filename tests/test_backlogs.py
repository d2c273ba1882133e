"""Tests that streaming jobs process a backlog by increasing the task count rather than the task size."""

from regionlift.plans.warehouse import Warehouse
from regionlift.runtime import shuffle_partitions
from regionlift.streaming import sessions
from regionlift.streaming.deduplication import DeduplicatedExport
from regionlift.streaming.feed import Feed
from tests.builders import BASE_DATE, make_city_map, collect_sorted_tuples
from tests.task_sizes import (
    ROWS_PER_FILE,
    get_max_partition_rows,
    make_small_partition_session,
    write_export,
)


def test_deduplicates_across_partitions_within_micro_batch(spark, tmp_path):
    batch_stats = []

    class SpyExport(DeduplicatedExport):
        def _add(self, batch_df, batch_id):
            batch_stats.append(
                (
                    get_max_partition_rows(batch_df),
                    shuffle_partitions(batch_df.sparkSession) >= 20,
                )
            )
            super()._add(batch_df, batch_id)

    input_events = write_export(tmp_path / "feed", 20)
    export = SpyExport(make_small_partition_session(spark), str(tmp_path / "copy"))
    export.follow(Feed(str(tmp_path / "feed"))).awaitTermination()
    assert batch_stats == [(ROWS_PER_FILE, True)]
    assert collect_sorted_tuples(export.daily_report()) == [
        (BASE_DATE, len(input_events), ROWS_PER_FILE, 0, 0.0)
    ]


def test_rolls_up_sessions_across_partitions_within_micro_batch(
    spark, tmp_path, monkeypatch
):
    max_partition_rows = []
    original_roll_up = sessions.roll_up

    def spy_roll_up(events_df):
        max_partition_rows.append(get_max_partition_rows(events_df))
        return original_roll_up(events_df)

    monkeypatch.setattr(sessions, "roll_up", spy_roll_up)
    write_export(tmp_path / "feed", 20)
    warehouse = Warehouse(
        make_small_partition_session(spark), str(tmp_path / "warehouse"), marts=()
    )
    warehouse.territory_map.replace(make_city_map(spark))
    sessions.maintain_warehouse(
        Feed(str(tmp_path / "feed")), warehouse
    ).awaitTermination()
    assert max_partition_rows == [ROWS_PER_FILE]
    assert (
        collect_sorted_tuples(warehouse.sessions.read(), "n_events")
        == [(20,)] * ROWS_PER_FILE
    )
