"""Tests for the physical plan properties required to scale to large inputs."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from regionlift import dataset
from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.operators import calendar, channels
from regionlift.queries import catalogue, definitions, markets, sessions, traffic
from regionlift.reports import visitors
from regionlift.runtime import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
    run_concurrently,
    stage,
)
from regionlift.sources.export import shards_in_period
from tests.builders import BASE_DATE, offset_date, make_event, write_tables
from tests.comparing import assert_matches_sql, get_physical_plan


def test_geo_daily_scans_export_once_with_nested_column_pruning(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    (read_schema,) = re.findall(
        r"web_events.*ReadSchema: (.*)",
        get_physical_plan(sessions.geo_daily(spark, sample_dir)),
    )
    assert "int_value" in read_schema
    assert not re.search(
        "double_value|transaction_id|collected_traffic_source|device|landed_at",
        read_schema,
    )


def test_sessions_are_partially_aggregated_before_single_shuffle(spark, sample_dir):
    _, pre_shuffle_plan = get_physical_plan(
        sessions.channel_rules(spark, sample_dir)
    ).split("Exchange")
    assert "partial_min" in pre_shuffle_plan


def test_visitors_are_not_reshuffled_per_grouping(spark, sample_dir):
    post_explode_plan = get_physical_plan(
        traffic.period_users(spark, sample_dir)
    ).partition("Generate")[0]
    (shuffle,) = re.findall("Exchange.*", post_explode_plan)
    assert "user_pseudo_id" not in shuffle


def test_shard_range_filter_is_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        shards_in_period(
            Dataset(spark, sample_dir).export(), Period(BASE_DATE, offset_date(4))
        )
    )
    assert (
        "GreaterThanOrEqual(table_suffix,20250610), LessThanOrEqual(table_suffix,20250614)"
        in plan
    )


def test_history_lookup_scans_only_outside_session_date_range(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []

    def span_spy(df, date_col):
        plans.append(get_physical_plan(df))
        return calendar.span(df, date_col)

    monkeypatch.setattr(dataset, "span", span_spy)
    rows = [
        make_event(day=offset_date(-3), sid=None),
        make_event(),
        make_event(day=offset_date(4)),
        make_event(day=offset_date(6), sid=None),
    ]
    data = Dataset(spark, write_tables(tmp_path, web_events=rows))
    assert data.with_history(data.daily_sessions())[1] == Period(
        offset_date(-3), offset_date(6)
    )
    (pushed_filters,) = re.findall(r"web_events.*PushedFilters: (.*)", "\n".join(plans))
    assert (
        "Or(LessThan(event_date,20250610),GreaterThan(event_date,20250614))"
        in pushed_filters
    )


def test_top_n_limits_are_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=400" in get_physical_plan(
        markets.city_table(spark, sample_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(markets.city_movers(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["geo_daily", "rulebook_reclassification", "campaign_uplift_interval"]
)
def test_lookup_tables_above_broadcast_threshold_use_shuffle_join(
    spark, awkward_dir, configure, monkeypatch, name
):
    monkeypatch.setattr(channels, "INLINE_TERMS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = catalogue()[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, definitions.load_statements()[name], awkward_dir)


def test_heavy_visitor_report_is_unchanged_above_broadcast_limit(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    result_df = visitors.profile_heavy_visitors(
        data.events(), data.territory_map(), broadcast_limit=1
    )
    assert "LeftSemi" not in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, definitions.load_statements()["heavy_visitors"], awkward_dir
    )


def test_intermediate_results_are_written_to_configured_shared_folder(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    shared_dir = urlparse(
        spark.conf.get(SHARED_FOLDER_SETTING, None) or str(tmp_path)
    ).path
    checkpointed_df = materialize(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(shared_dir) and list(
        checkpoint_dir.glob("rdd-*")
    )
    assert all(
        shared_dir in file for file in stage(checkpointed_df, "numbers").inputFiles()
    )


def test_shared_folder_does_not_fall_back_to_local_disk_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda num_rows: results.append(
                1 / num_rows * spark.range(num_rows).count()
            ),
            [0, 2, 4],
        )
    assert results == [1, 1]
