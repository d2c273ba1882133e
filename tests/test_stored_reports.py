"""Test reports and dashboard releases built from a warehouse."""

from datetime import date

import pytest

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.operators.flights import flights_overlapping
from regionlift.operators.measures import daily_totals
from regionlift.plans.build import store_map
from regionlift.plans.dashboard import Release, DashboardSelection
from regionlift.plans.warehouse import Warehouse
from regionlift.queries import campaigns, catalogue, definitions, jobs, markets, traffic
from regionlift.reports import channels, cities, maps, territories, trends
from regionlift.reports.campaigns import carryover, indexed_series, uplift
from regionlift.runtime import run_concurrently
from regionlift.sources.csv_files import read_csv
from tests.builders import collect_sorted_tuples
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.overlapping import run_checks_concurrently

TABS = {
    "overview",
    "trends",
    "tv_regions",
    "cities",
    "map",
    "channel_mix",
    "campaign_impact",
}
JUNE = Period(date(2025, 6, 1), date(2025, 6, 30))
SERVED_BY_MARTS = """
    geo_daily geo_channel_daily territory_league territory_share top_cities map_points trend_yoy trend_pop
    flight_overlay channel_mix_weekly halo_index campaign_uplift campaign_carryover agency_csv_export
""".split()


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    dataset = Dataset(spark, awkward_dir)
    target_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    store_map(target_warehouse, dataset.territory_map())
    target_warehouse.replace_all(dataset.sessions())
    return target_warehouse.root


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("campaign_uplift", "geo_daily"),
        ("city_movers", "geo_daily"),
        ("map_edit_impact", "sessions"),
        ("rulebook_reclassification", "sessions"),
        ("store_catchment", "sessions"),
        ("campaign_channel_uplift", "geo_channel_daily"),
        ("control_matching", "geo_channel_daily"),
    ],
)
def test_warehouse_report_matches_sql_without_reading_export(
    spark, awkward_dir, warehouse, name, table
):
    result_df = catalogue()[name](spark, awkward_dir, warehouse)
    large_tables = ("web_events", "sessions", "geo_daily", "geo_channel_daily")
    assert {
        table_name
        for table_name in large_tables
        for file in result_df.inputFiles()
        if f"/{table_name}" in file
    } == {table}
    assert_matches_sql(result_df, definitions.load_statements()[name], awkward_dir)


@pytest.fixture(scope="module")
def from_the_marts(request, spark, awkward_dir, tmp_path_factory):
    dataset = Dataset(spark, awkward_dir)
    target_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    store_map(target_warehouse, dataset.territory_map())
    target_warehouse.replace_all(dataset.sessions(), keep_sessions=False)

    def check_report(name, folder):
        assert_matches_sql(
            catalogue()[name](spark, folder, target_warehouse.root),
            definitions.load_statements()[name],
            folder,
        )

    yield from run_checks_concurrently(request, check_report)


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize("name", SERVED_BY_MARTS)
def test_additive_reports_need_only_the_two_marts(from_the_marts, name, folder):
    from_the_marts[name, folder].result()


def test_comparison_prunes_partitions_between_periods(spark, awkward_dir, warehouse):
    files = traffic.trend_comparison(spark, awkward_dir, warehouse, JUNE).inputFiles()
    scanned_months = {file.split("/dt=")[1][:7] for file in files}
    assert "2025-06" in scanned_months and scanned_months <= {
        "2024-06",
        "2024-07",
        "2025-06",
    }


def test_period_filters_report_and_prunes_partitions(spark, awkward_dir, warehouse):
    june_from_clause = "FROM (SELECT tv_region, {measures} FROM labelled WHERE dt BETWEEN '2025-06-01' AND '2025-06-30' GROUP BY 1)"
    for warehouse_path in (None, warehouse):
        result_df = markets.territory_metrics(spark, awkward_dir, warehouse_path, JUNE)
        assert_matches_sql(
            result_df,
            definitions.complete("SELECT *, {rates} " + june_from_clause),
            awkward_dir,
        )
    assert all("/dt=2025-06-" in file for file in result_df.inputFiles())


def test_period_filters_flights_without_changing_their_results(
    spark, awkward_dir, warehouse
):
    april = Period(date(2025, 4, 10), date(2025, 4, 11))
    filtered_df = campaigns.campaign_carryover(spark, awkward_dir, warehouse, april)
    assert not any("/dt=2024-" in file for file in filtered_df.inputFiles())
    assert_same_rows(
        filtered_df,
        campaigns.campaign_carryover(spark, awkward_dir, warehouse).filter(
            "flight_id = 4"
        ),
    )


def test_invalid_warehouse_path_raises_file_not_found(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        markets.territory_metrics(spark, awkward_dir, str(tmp_path), JUNE)


def test_release_contains_all_tabs_for_selection(
    spark, awkward_dir, warehouse, tmp_path
):
    output_dir = str(tmp_path)
    manifest = jobs.dashboard_extracts(
        spark, awkward_dir, warehouse, output_dir, JUNE, "users", "year_ago", True
    ).collect()
    (tmp_path / "29990101-stopped-midway" / "overview").mkdir(parents=True)
    release = Release.latest(spark, output_dir)

    assert {entry.tab for entry in manifest} == TABS
    for entry in manifest:
        assert (entry.period_start, entry.period_end, entry.comparison) == (
            JUNE.start,
            JUNE.end,
            "year_ago",
        )
        values_by_column = release.view(entry.tab, entry.view).toArrow().to_pydict()
        assert entry.n_rows == len(next(iter(values_by_column.values()))) > 0
        assert entry.metric == "(all)" or any(
            entry.metric in name
            for name in [*values_by_column, *values_by_column.get("metric", [])]
        )
    assert {entry.view for entry in manifest if entry.metric == "sessions"} == {
        "halo",
        "indexed_series",
        "carryover",
    }

    def count_home_country_users(period, group_by="NULL"):
        date_filter = f"dt BETWEEN '{period.start}' AND '{period.end}'"
        counts = fetch_sql_rows(
            f"SELECT {group_by}, count(DISTINCT user_pseudo_id) FROM home WHERE {date_filter} GROUP BY 1",
            awkward_dir,
        )
        return dict(row.values() for row in counts)

    assert dict(
        collect_sorted_tuples(release.view("overview", "kpis"), "period", "users")
    ) == {
        "current": count_home_country_users(JUNE)[None],
        "year_ago": count_home_country_users(JUNE.year_ago())[None],
    }
    users_by_territory = count_home_country_users(JUNE, "tv_region")
    home_country_filter = "tv_region <> 'Non-UK'"
    for view_df in (
        release.view("overview", "league"),
        release.view("tv_regions", "metrics"),
        release.view("trends", "by_territory").filter("grain = 'month'"),
        release.view("trends", "comparison").filter("grain = 'month'"),
    ):
        assert (
            dict(
                collect_sorted_tuples(
                    view_df.filter(home_country_filter), "tv_region", "users"
                )
            )
            == users_by_territory
        )

    cities_df = release.view("cities", "table")
    assert_same_rows(
        read_csv(spark, f"{release.path}/csv/cities/table", cities_df.schema), cities_df
    )


def test_every_view_matches_report_built_from_sessions(
    spark, awkward_dir, warehouse, tmp_path
):
    jobs.dashboard_extracts(
        spark, awkward_dir, None, str(tmp_path), JUNE, "transactions"
    )
    release = Release.latest(spark, str(tmp_path))
    dataset = Dataset(spark, awkward_dir, warehouse)
    sessions_df = dataset.sessions()
    territory_map_df = dataset.territory_map()
    households_df = dataset.households()
    current_df = sessions_df.filter(JUNE.holds("dt"))
    prior_period = JUNE.previous()
    metric = "transactions"
    daily_df = daily_totals(sessions_df, "tv_region")
    flights_df = flights_overlapping(dataset.flights(), JUNE)
    expected = {
        "kpis": territories.headline_kpis(
            sessions_df, {"current": JUNE, "previous": prior_period}
        ),
        "league": territories.rank_territories(
            current_df, territory_map_df, households_df, metric
        ),
        "monthly_share": territories.monthly_share(current_df, metric),
        "top_cities": cities.top_places(current_df, metric),
        "by_territory": trends.by_territory(current_df),
        "by_nation": trends.by_nation(current_df),
        "comparison": trends.compared_series(sessions_df, JUNE, prior_period, metric),
        "on_air": trends.with_flights(current_df, flights_df, [metric]),
        "metrics": territories.metrics_table(current_df),
        "household_index": territories.household_index(
            current_df, territory_map_df, households_df
        ),
        "table": cities.table(current_df, metric),
        "movers": cities.top_movers(sessions_df, JUNE, prior_period, [metric]),
        "points": maps.points(
            current_df, territory_map_df, dataset.table("stores"), [metric]
        ),
        "weekly": channels.weekly_mix(current_df, [metric]),
        "halo": channels.weekly_halo_index(
            sessions_df.filter(Period(prior_period.start, JUNE.end).holds("dt")),
            prior_period,
            JUNE,
        ),
        "uplift": uplift(daily_df, flights_df),
        "indexed_series": indexed_series(daily_df, flights_df, [metric]),
        "carryover": carryover(daily_df, flights_df, dataset.history(), [metric]),
    }
    entries = release.manifest.read().collect()
    assert {entry.view for entry in entries} == expected.keys()
    run_concurrently(
        spark,
        lambda entry: assert_same_rows(
            release.view(entry.tab, entry.view), expected[entry.view]
        ),
        entries,
    )


def test_latest_returns_none_without_committed_release(spark, tmp_path):
    assert Release.latest(spark, str(tmp_path / "absent")) is None


@pytest.mark.parametrize("choice", [{"metric": "profit"}, {"comparison": "next"}])
def test_dashboard_selection_rejects_unknown_metric_or_comparison(choice):
    with pytest.raises(ValueError, match="Unknown"):
        DashboardSelection(JUNE, **choice)
