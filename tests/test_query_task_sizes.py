"""End-to-end queries aggregate events in small tasks, and their results are independent of partitioning."""

import pytest

from regionlift.queries import catalogue, definitions
from tests.builders import collect_sorted_tuples, write_tables
from tests.comparing import assert_matches_sql
from tests.task_sizes import (
    ROWS_PER_FILE,
    make_high_traffic_tables,
    capture_rollup_task_sizes,
    make_small_partition_session,
    write_small_files,
)

STATEMENTS = definitions.load_statements()
QUERIES = [
    "campaign_predicted_orders",
    "full_backfill",
    "mart_reports",
    "purchase_propensity",
    "session_rollup",
    "geo_channel_daily",
    "halo_index",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_aggregates_in_small_tasks(spark, tmp_path, monkeypatch, name):
    query = catalogue()[name]
    tables = make_high_traffic_tables()
    max_task_sizes = capture_rollup_task_sizes(monkeypatch)
    result_df = query(
        make_small_partition_session(spark),
        write_small_files(tmp_path / "split", **tables),
    )
    assert max(max_task_sizes) == ROWS_PER_FILE

    unsplit_dir = write_tables(tmp_path / "whole", **tables)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], unsplit_dir)
    else:
        expected = collect_sorted_tuples(query(spark, unsplit_dir))
        assert expected and collect_sorted_tuples(result_df) == [
            pytest.approx(row) for row in expected
        ]
