"""Command-line interface. This is the only module that derives a job's run date from the system clock."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regionlift.dataset import Dataset
from regionlift.functions.dates import COMPARISONS, GRAINS, Period, format_shard_name
from regionlift.operators.arrivals import REFRESH_DAYS
from regionlift.operators.measures import MEASURES, RATES
from regionlift.operators.territories import apply_edits, build_map
from regionlift.plans import build
from regionlift.plans.flight_exchange import FlightStore
from regionlift.plans.relabel import relabel_history
from regionlift.plans.repair import repair_stale_days
from regionlift.plans.restate import apply_restatements
from regionlift.plans.top_up import IncrementalRefresh
from regionlift.plans.warehouse import Warehouse
from regionlift.queries import catalogue, jobs
from regionlift.reports.trends import DIMENSIONS
from regionlift.runtime import build_session
from regionlift.sources import flight_files
from regionlift.sources.csv_files import read_csv, write_csv
from regionlift.sources.export import open_shards, shard_store
from regionlift.sources.schemas import INPUT_TABLES
from regionlift.streaming.deduplication import DeduplicatedExport
from regionlift.streaming.feed import Feed
from regionlift.streaming.intraday import HourlyResponse
from regionlift.streaming.late_routing import RoutedExport
from regionlift.streaming.restatements import apply_notices
from regionlift.streaming.sessions import maintain_warehouse

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, argparse.Namespace], int | None]

# Options of the `query` command, forwarded as keyword arguments to the queries that accept them.
_QUERY_OPTIONS = (
    "warehouse",
    "output",
    "period",
    "baseline",
    "today",
    "start",
    "metric",
    "comparison",
    "sort_by",
    "search",
    "dimension",
    "grain",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(catalogue().items()):
            print(f"{name}: {_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("regionlift").setLevel(logging.INFO)
    try:
        return options.handler(build_session(options.cores), options) or 0
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"{exc.getMessageParameters()['path']} does not exist.")


def _load_shards(
    spark: SparkSession, options: argparse.Namespace, period: Period
) -> DataFrame:
    if options.store:
        return open_shards(spark, shard_store(spark, options.store).path, period)
    return Dataset(spark, options.data).shards(period)


def _load_territory_map(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    dataset = Dataset(spark, options.data)
    if options.city_list:
        base_map = build_map(
            read_csv(spark, options.city_list, INPUT_TABLES["city_territories"])
        )
    else:
        base_map = dataset.territory_map()
    return (
        apply_edits(base_map, dataset.table("map_edits"))
        if options.with_edits
        else base_map
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the territory map and backfill the marts, or run a map-only or refresh-only build."""
    warehouse = Warehouse(spark, options.warehouse)
    build.run(
        warehouse,
        partial(_load_shards, spark, options),
        partial(_load_territory_map, spark, options),
        options.today,
        map_only=options.map_only,
        refresh_only=options.refresh,
        days=options.days,
        since=options.since,
        keep_sessions=not options.marts_only,
    )
    if options.namespace:
        warehouse.register(options.namespace)


def _run_scheduled_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the daily 09:00 UTC refresh from a scheduler."""
    export = _load_shards(spark, options, build.refresh_window(options.run_date))
    build.scheduled_refresh(
        Warehouse(spark, options.warehouse), export, options.run_date
    )


def _load_intraday(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load intraday data for days without a daily shard, and finalise days whose shard has arrived."""
    days = IncrementalRefresh(Warehouse(spark, options.warehouse)).run(
        Dataset(spark, options.data).export(), options.moment
    )
    log.info("Topped up %d days: %s", len(days), " ".join(map(str, days)))


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the days whose source events have changed since the last build."""
    period = Period(*options.period)
    days = repair_stale_days(
        Warehouse(spark, options.warehouse),
        _load_shards(spark, options, period),
        period,
    )
    log.info("Rebuilt %d stale days: %s", len(days), " ".join(map(str, days)))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild individual days outside the refresh window."""
    days = set(options.days)
    if options.late_events:
        days.update(
            RoutedExport(spark, options.late_events).days_to_rebuild(
                options.landed_since
            )
        )
    if days:
        export = _load_shards(spark, options, Period(min(days), max(days)))
        build.rebuild_days(Warehouse(spark, options.warehouse), export, days)


def _relabel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an updated territory map and apply it to all stored history."""
    days = relabel_history(
        Warehouse(spark, options.warehouse), _load_territory_map(spark, options)
    )
    log.info("Relabelled %d days.", len(days))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact streamed and relabelled sessions into their daily partitions."""
    log.info(
        "Compacted %d days.",
        len(Warehouse(spark, options.warehouse).sessions.compact()),
    )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show mismatches between the stored marts, and exit with status 1 if there are any."""
    mismatches = (
        Warehouse(spark, options.warehouse)
        .reconciliation()
        .filter("NOT agree")
        .orderBy("date", "tv_region")
    )
    count = mismatches.count()
    log.info("The marts disagree on %d dates and territories.", count)
    if count:
        mismatches.show(options.rows, truncate=False)
    return int(count > 0)


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy daily export shards into a store partitioned by shard."""
    period = Period(*options.period)
    shards = Dataset(spark, options.data).shards(period)
    shard_store(spark, options.store).replace_partitions(
        shards, [format_shard_name(day) for day in period.dates()]
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the restatement notices to a stored copy of the export."""
    dataset = Dataset(spark, options.data)
    store = shard_store(spark, options.store)
    shards = apply_restatements(
        store, dataset.table("restated_events"), dataset.table("restatement_notices")
    )
    shards.dropna(subset="notice_id").orderBy("table_suffix").show(options.rows)


def _sync_flights(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import shared JSON flight files into the warehouse, then export all flights for sharing."""
    store = FlightStore(spark, options.warehouse)
    if options.data:
        store.start_with(Dataset(spark, options.data).flights())
    store.merge(flight_files.read_files(spark, options.files))
    log.info(
        "Set aside %d files and objects in %s.",
        store.rejects.read().count(),
        store.rejects.path,
    )
    log.info("Exported revision %d to %s.", store.revision(), store.export())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the dashboard extracts as a new release."""
    extract_args = (
        Period(*options.period),
        options.metric,
        options.comparison,
        options.csv,
    )
    jobs.dashboard_extracts(
        spark, options.data, options.warehouse, options.output, *extract_args
    ).show(100)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query over a directory of incoming files."""
    _start_stream(spark, options).awaitTermination()


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    feed = Feed(options.feed, options.files_per_batch, options.interval)
    output_dir = options.output
    if options.name == "sessions":
        return maintain_warehouse(feed, Warehouse(spark, output_dir))
    if options.name == "deduplication":
        return DeduplicatedExport(spark, output_dir).follow(feed)
    if options.name == "late-routing":
        return RoutedExport(spark, output_dir).follow(feed)
    if options.data is None:
        raise ValueError(f"The {options.name} stream needs --data.")
    dataset = Dataset(spark, options.data)
    if options.name == "intraday":
        return HourlyResponse(spark, output_dir).follow(feed, dataset.territory_map())
    return apply_notices(
        feed,
        Warehouse(spark, output_dir),
        dataset.export,
        lambda: dataset.table("restated_events"),
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query, and show its first rows or export the full result as CSV."""
    query = catalogue()[options.name]
    provided = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name) is not None
    }
    unsupported = sorted(provided.keys() - inspect.signature(query).parameters.keys())
    if unsupported:
        raise ValueError(
            f"{options.name} does not take --{unsupported[0].replace('_', '-')}."
        )
    kwargs = {
        name: Period(*value) if isinstance(value, list) else value
        for name, value in provided.items()
    }
    result = query(spark, options.data, **kwargs)
    if options.csv:
        log.info("Wrote %s.", write_csv(result, options.csv, options.name))
    else:
        result.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="regionlift",
        description="Session marts and regional TV analytics on Spark.",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, not under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    period_kwargs = {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    }
    today = datetime.now(timezone.utc).date()
    folder_help = {
        "data": "folder of input tables",
        "warehouse": "folder of the stored map, sessions and marts",
        "output": "folder to write into",
        "store": "folder that holds the stored copy of the export",
        "files": "folder of JSON files of flights",
        "feed": "folder into which files arrive",
    }

    def add_command(
        name: str,
        handler: Handler,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        for folder in (*required, *optional):
            subparser.add_argument(
                f"--{folder}",
                required=folder in required,
                metavar="FOLDER",
                help=folder_help[folder],
            )
        return subparser.add_argument

    def add_map_options(add_option: Callable) -> None:
        add_option(
            "--city-list",
            metavar="CSV",
            help="take the city list from this file, not from the input tables",
        )
        add_option(
            "--with-edits",
            action="store_true",
            help="apply the map edits to the city list",
        )

    add_option = add_command("build", _build, ["data", "warehouse"], ["store"])
    add_option(
        "--map-only",
        action="store_true",
        help="only replace the stored map; wins over --refresh",
    )
    add_option(
        "--refresh",
        action="store_true",
        help="only rebuild today and the --days before it",
    )
    add_option(
        "--days",
        type=int,
        default=REFRESH_DAYS,
        help="days before today that a refresh covers",
    )
    add_option("--today", default=today, help="default: today in UTC", **date_kwargs)
    add_option(
        "--since",
        default=build.HISTORY_START,
        help="first day of a backfill",
        **date_kwargs,
    )
    add_option(
        "--marts-only",
        action="store_true",
        help="set up a new warehouse without the session table",
    )
    add_option(
        "--namespace",
        help="also offer the stored tables as SQL views in this catalog namespace",
    )
    add_map_options(add_option)

    add_option = add_command(
        "scheduled", _run_scheduled_refresh, ["data", "warehouse"], ["store"]
    )
    add_option("--run-date", default=today, help="default: today in UTC", **date_kwargs)

    add_option = add_command("top-up", _load_intraday, ["data", "warehouse"])
    add_option(
        "--moment",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        metavar="TIME",
        help="default: now",
    )

    add_option = add_command("rebuild", _rebuild, ["data", "warehouse"], ["store"])
    add_option("days", nargs="*", **date_kwargs)
    add_option(
        "--late-events",
        metavar="FOLDER",
        help="also the days for which late-routing has set events aside there",
    )
    add_option(
        "--landed-since",
        type=_parse_timestamp,
        metavar="TIME",
        help="count only late events since this UTC time",
    )

    add_option = add_command("repair", _repair, ["data", "warehouse"], ["store"])
    add_option("--period", required=True, help="days to check", **period_kwargs)

    add_map_options(add_command("relabel", _relabel, ["data", "warehouse"]))
    add_command("compact", _compact, ["warehouse"])

    add_option = add_command("reconcile", _reconcile, ["warehouse"])
    add_option(
        "--rows",
        type=int,
        default=50,
        help="disagreements to show; the query mart_reconciliation has them all",
    )

    add_option = add_command("copy", _copy, ["data", "store"])
    add_option("--period", required=True, help="days to copy", **period_kwargs)

    add_option = add_command("restate", _restate, ["data", "store"])
    add_option("--rows", type=int, default=50, help="shards to show")

    add_command("flights", _sync_flights, ["files", "warehouse"], ["data"])

    add_option = add_command("publish", _publish, ["data", "output"], ["warehouse"])
    add_option("--period", required=True, **period_kwargs)
    add_option("--metric", choices=MEASURES, default="revenue")
    add_option("--comparison", choices=COMPARISONS, default="previous")
    add_option("--csv", action="store_true", help="write every view as CSV too")

    add_option = add_command("stream", _stream, ["feed", "output"], ["data"])
    add_option(
        "name",
        choices=[
            "sessions",
            "restatements",
            "deduplication",
            "late-routing",
            "intraday",
        ],
    )
    add_option(
        "--interval",
        help='keep running, with a batch every e.g. "5 minutes"; default: catch up and stop',
    )
    add_option("--files-per-batch", type=int)

    add_option = add_command("query", _query, ["data"], ["warehouse", "output"])
    add_option(
        "name", choices=sorted(catalogue()), metavar="NAME", help="see the list command"
    )
    add_option("--csv", metavar="FOLDER", help="write the result to FOLDER/NAME")
    add_option("--rows", type=int, default=20, help="rows to show")
    add_option("--period", **period_kwargs)
    add_option("--baseline", **period_kwargs)
    add_option("--today", **date_kwargs)
    add_option("--start", help="first day that a model predicts", **date_kwargs)
    add_option(
        "--metric", choices=[*MEASURES, *RATES], help="only trend_explorer takes a rate"
    )
    add_option("--dimension", choices=DIMENSIONS)
    add_option("--grain", choices=GRAINS)
    add_option("--comparison", choices=COMPARISONS)
    add_option("--sort-by", choices=[*MEASURES, *RATES])
    add_option("--search", help="text that a city's name must contain")
    return parser


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
