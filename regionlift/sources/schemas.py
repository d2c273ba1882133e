"""Input table schemas. Skipping schema inference keeps shard names as strings and avoids sampling Parquet footers."""

# Event fields as written by the web analytics export.
EVENT_FIELDS = """
    event_date string,
    event_timestamp bigint,
    event_name string,
    event_params array<struct<
        key: string,
        value: struct<string_value: string, int_value: bigint, float_value: double, double_value: double>>>,
    user_pseudo_id string,
    device struct<category: string>,
    geo struct<country: string, region: string, city: string>,
    ecommerce struct<purchase_revenue: double, transaction_id: string>,
    collected_traffic_source struct<manual_source: string, manual_medium: string, gclid: string>
"""

EXPORT = f"table_suffix string, {EVENT_FIELDS}, landed_at timestamp"
NOTICES = "notice_id bigint, table_suffix string, restated_at timestamp, reason string"
TERRITORY_MAP = "region string, city string, tv_region string, lat double, lng double"
FLIGHTS = """
    flight_id bigint, flight_name string, start_date date, end_date date,
    test_regions array<string>, control_regions array<string>
"""

INPUT_TABLES = {
    "web_events": EXPORT,
    "restated_events": f"notice_id bigint, {EXPORT}",
    "restatement_notices": NOTICES,
    "export_lines": "line_id bigint, file_name string, line string",
    "city_territories": f"line_no bigint, {TERRITORY_MAP}",
    "map_edits": f"edit_id bigint, {TERRITORY_MAP}",
    "tv_households": "tv_region string, households bigint",
    "stores": "store_id bigint, store_name string, lat double, lng double",
    "flights": FLIGHTS,
    "flight_spend": "spend_id bigint, flight_id bigint, tv_region string, date date, spend double, impacts bigint",
    "flight_files": "file_id bigint, exported_at timestamp, body string",
    "channel_rulebook": """
        rule_no bigint, channel string, mediums array<string>, source_words array<string>, needs_gclid boolean
    """,
}
