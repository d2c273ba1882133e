"""End-to-end CLI tests, from initial setup to report export."""

import csv
import json

import pytest

from regionlift.cli import main
from regionlift.operators.marts import CHANNEL_MART
from regionlift.plans.warehouse import Warehouse
from regionlift.queries import catalogue
from tests.builders import (
    BURFORD,
    CITY_MAP,
    BASE_DATE,
    offset_date,
    make_event,
    moment,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_marts_match_full_build

EVENTS = [
    make_event("purchase", offset_date(-8), amount=5),
    make_event(day=offset_date(-1), place=BURFORD),
]
LATE_EVENTS = [
    make_event(day=offset_date(-8), user="bo"),
    make_event(day=offset_date(-7)),
    make_event(landed_at=moment(BASE_DATE, 8)),
]
LOOKUP_TABLES = {
    "city_territories": [(line_no, *entry) for line_no, entry in enumerate(CITY_MAP)],
    "map_edits": [(1, "North", "Burford", None, None, None)],
}


def run(command, *arguments, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([command, *flags, *map(str, arguments)])


def test_builds_updates_queries_and_reconciles_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_options = {
        "data": write_tables(tmp_path / "early", web_events=EVENTS, **LOOKUP_TABLES),
        "warehouse": warehouse.root,
    }
    updated_options = {
        "data": write_tables(
            tmp_path / "later", web_events=EVENTS + LATE_EVENTS, **LOOKUP_TABLES
        ),
        "warehouse": warehouse.root,
    }

    assert run("build", today=BASE_DATE, **initial_options) == 0
    run("scheduled", run_date=BASE_DATE, **updated_options)
    run("rebuild", offset_date(-7), **updated_options)
    assert_marts_match_full_build(warehouse, EVENTS + LATE_EVENTS[1:])
    run("repair", "--period", offset_date(-30), BASE_DATE, **updated_options)
    run("relabel", "--with-edits", **updated_options)
    assert_marts_match_full_build(warehouse, EVENTS + LATE_EVENTS, CITY_MAP[:1])

    run(
        "query",
        "city_search",
        search="ASH",
        sort_by="users",
        csv=tmp_path / "out",
        **updated_options,
    )
    (csv_path,) = (tmp_path / "out" / "city_search").glob("*.csv")
    rows = csv.DictReader(csv_path.read_text().splitlines())
    assert [(row["city"], row["users"], row["revenue"]) for row in rows] == [
        ("Ashford", "2", "5.0")
    ]

    assert run("reconcile", warehouse=warehouse.root) == 0
    mart = warehouse.mart(CHANNEL_MART)
    mart.replace_partitions(mart.read([]), [BASE_DATE])
    assert run("reconcile", warehouse=warehouse.root) == 1


def test_builds_marts_from_restated_export_copy(spark, tmp_path):
    restated_events = [make_event("purchase", offset_date(-8), amount=6, notice_id=1)]
    notices = [(1, restated_events[0]["table_suffix"], moment(BASE_DATE), None)]
    tables = {
        "web_events": EVENTS,
        "restated_events": restated_events,
        "restatement_notices": notices,
        **LOOKUP_TABLES,
    }
    path_options = {
        "data": write_tables(tmp_path / "data", **tables),
        "store": tmp_path / "store",
    }
    with pytest.raises(SystemExit):
        run("restate", **path_options)

    run("copy", "--period", offset_date(-9), BASE_DATE, **path_options)
    run("restate", **path_options)
    run("build", today=BASE_DATE, warehouse=tmp_path / "warehouse", **path_options)
    assert_marts_match_full_build(
        Warehouse(spark, str(tmp_path / "warehouse")), restated_events + EVENTS[1:]
    )


def test_rebuilds_dates_with_late_events_detected_by_stream(spark, tmp_path):
    late_event = make_event(day=offset_date(-8), user="bo", landed_at=moment(BASE_DATE))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    run(
        "build",
        today=BASE_DATE,
        data=write_tables(tmp_path / "early", web_events=EVENTS, **LOOKUP_TABLES),
        warehouse=warehouse.root,
    )

    updated_dir = write_tables(tmp_path / "later", web_events=[*EVENTS, late_event])
    run(
        "stream",
        "late-routing",
        feed=f"{updated_dir}/web_events*",
        output=tmp_path / "routed",
    )
    run(
        "rebuild",
        data=updated_dir,
        warehouse=warehouse.root,
        late_events=tmp_path / "routed",
    )
    assert_marts_match_full_build(warehouse, [*EVENTS, late_event])


def test_reports_use_flights_imported_into_warehouse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        flights=[(1, "undated", None, None, ["A"], ["B"])],
        **LOOKUP_TABLES,
    )
    flights_to_import = [
        {
            "id": 2,
            "start": "2025-06-09",
            "end": "2025-06-10",
            "test": ["B"],
            "control": ["A"],
        }
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "june.json").write_text(
        json.dumps(flights_to_import, indent=2)
    )

    warehouse_dir = str(tmp_path / "warehouse")
    run("build", "--map-only", data=data_dir, warehouse=warehouse_dir)
    run("flights", files=tmp_path / "inbox", data=data_dir, warehouse=warehouse_dir)
    validation_df = catalogue()["flight_validation"](spark, data_dir, warehouse_dir)
    assert collect_sorted_tuples(validation_df, "flight_id", "status") == [
        (1, "bad_dates"),
        (2, "valid"),
    ]


def test_reports_missing_input_table_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query", "first_touch", data=tmp_path)
    assert "web_events.parquet does not exist." in capsys.readouterr().err


def test_loads_territory_map_from_hand_edited_csv(spark, tmp_path):
    csv_path = tmp_path / "cities.csv"
    csv_path.write_text(
        'line_no,region,city,tv_region,lat,lng\r\n1,North,"Bay, Old",A,51.5,-0.1\r\n'
    )
    run("build", "--map-only", data=tmp_path, warehouse=tmp_path, city_list=csv_path)
    assert collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).territory_map.read()
    ) == [("North", "Bay, Old", "A", 51.5, -0.1)]


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(catalogue())


def test_rejects_unsupported_query_option(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query", "geo_daily", data=tmp_path, search="x")
    assert "geo_daily does not take --search" in capsys.readouterr().err
