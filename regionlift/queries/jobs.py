"""Jobs that write tables or files and return the written data.

Each job writes to `output`, which defaults to a new subdirectory of the cluster's shared directory.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period, get_comparison_periods
from regionlift.functions.numbers import format_output
from regionlift.operators import sketches
from regionlift.operators.marts import MARTS
from regionlift.operators.sessions import LOCATION, SESSION_FIGURES, SESSION_KEY, TOUCH
from regionlift.plans import build, dashboard
from regionlift.plans.flight_exchange import FlightStore
from regionlift.plans.ingest import ExtractStore
from regionlift.plans.restate import apply_restatements
from regionlift.plans.warehouse import Warehouse
from regionlift.queries.defaults import REPORTING_PERIOD, TODAY
from regionlift.reports import cities, mart_tables
from regionlift.runtime import new_folder
from regionlift.sources import export
from regionlift.sources.csv_files import read_csv, write_csv
from regionlift.sources.tables import PartitionedTable


def full_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Run the initial load: write the territory map and backfill both marts from the export."""
    data = Dataset(spark, data_dir)
    warehouse = _warehouse(spark, output)
    build.run(warehouse, data.shards, data.territory_map, today, keep_sessions=False)
    return warehouse.stacked_marts()


def territory_map_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the territory map table from the manually maintained city list without modifying the marts."""
    data = Dataset(spark, data_dir)
    warehouse = _warehouse(spark, output)
    build.run(warehouse, data.shards, data.territory_map, TODAY, map_only=True)
    return warehouse.territory_map.read()


def classified_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialise labelled sessions for all dates as input to downstream marts and reports."""
    sessions_table = _warehouse(spark, output).sessions
    sessions_table.replace(Dataset(spark, data_dir).sessions())
    label_columns = ("tv_region", "channel")
    return format_output(
        sessions_table.read(),
        *SESSION_KEY,
        "user_pseudo_id",
        *LOCATION,
        *SESSION_FIGURES,
        *TOUCH,
        *label_columns,
    )


def mart_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the marts with each other and the sessions table, building a warehouse first if none is given."""
    store = _warehouse(spark, warehouse)
    if warehouse is None:
        store.replace_all(Dataset(spark, data_dir).sessions())
    return store.reconciliation()


def mart_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period = Period(REPORTING_PERIOD.start, TODAY - timedelta(days=1)),
    comparison: str | None = None,
) -> DataFrame:
    """Report territory, city and channel gainers and decliners using only the two marts.

    If no warehouse is given, the marts are backfilled first.
    """
    store = _warehouse(spark, warehouse)
    comparison_periods = get_comparison_periods(period, comparison)
    if warehouse is None:
        data = Dataset(spark, data_dir)
        build.run(store, data.shards, data.territory_map, TODAY, keep_sessions=False)
    partition_dates = [
        day
        for date_range in (period, *comparison_periods.values())
        for day in date_range.dates()
    ]
    tables = [store.mart(mart) for mart in MARTS]
    for table in tables:
        table.require()
    return mart_tables.gainers_and_decliners(
        *(table.read(partition_dates) for table in tables), period, comparison_periods
    )


def approx_period_users(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per week, month and quarter from sketches stored per day and territory.

    The sketches are built on first use. In a warehouse, subsequent jobs keep them up to date.
    """
    sketch_table = _warehouse(spark, warehouse).mart(sketches.VISITOR_SUMMARIES)
    if not sketch_table.partitions():
        sketch_table.replace(
            sketches.VISITOR_SUMMARIES.build(
                Dataset(spark, data_dir, warehouse).sessions()
            )
        )
    return sketches.estimate_visitors_by_grain(sketch_table.read())


def scan_window(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = Period(build.HISTORY_START, TODAY - timedelta(days=1)),
) -> DataFrame:
    """Write the export partitioned by shard and summarise the shards within `period`."""
    store = _shard_store(spark, output)
    store.replace(Dataset(spark, data_dir).export())
    return export.shard_overview(export.read_window(store, period))


def restatement_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the daily shards, apply upstream restatements to the copy, and return a per-shard report."""
    data = Dataset(spark, data_dir)
    store = _shard_store(spark, output)
    store.replace(export.daily_shards(data.export()))
    return apply_restatements(
        store, data.table("restated_events"), data.table("restatement_notices")
    )


def export_json_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw JSON extracts into daily partitions, quarantine malformed lines, and return each line's load status."""
    store = ExtractStore(spark, output or new_folder(spark, "extracts"))
    store.load(Dataset(spark, data_dir).table("export_lines"))
    return store.outcomes()


def flights_json_exchange(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge user-supplied JSON files into the flight store and export the result in the same format."""
    data = Dataset(spark, data_dir)
    flight_store = FlightStore(spark, output or new_folder(spark, "flights"))
    flight_store.start_with(data.flights())
    flight_store.merge(data.table("flight_files"))
    flight_store.export()
    return flight_store.flights()


def agency_csv_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    output: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Export monthly city metrics as CSV for a media agency and read the files back."""
    monthly_metrics = cities.monthly_place_metrics(
        Dataset(spark, data_dir, warehouse, period).traffic()
    )
    return read_csv(
        spark,
        write_csv(
            monthly_metrics, output or new_folder(spark, "csv"), "cities_by_month"
        ),
        monthly_metrics.schema,
    )


def dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
    metric: str = "revenue",
    comparison: str = "previous",
    with_csv: bool = False,
) -> DataFrame:
    """Publish the views of all seven dashboard tabs as one release, and return its manifest."""
    data = Dataset(spark, data_dir, warehouse)
    selection = dashboard.DashboardSelection(period, metric, comparison)
    return dashboard.publish(
        data, selection, output or new_folder(spark, "dashboard"), with_csv
    ).manifest.read()


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or new_folder(spark, "warehouse"))


def _shard_store(spark: SparkSession, root: str | None) -> PartitionedTable:
    return export.shard_store(spark, root or new_folder(spark, "export"))
