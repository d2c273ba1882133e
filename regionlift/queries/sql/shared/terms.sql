daily_rows AS (SELECT * FROM web_events WHERE NOT starts_with(table_suffix, 'intraday_')),
latest_notices AS (SELECT table_suffix, max(notice_id) AS notice_id FROM restatement_notices GROUP BY ALL),
restated_export AS (
    SELECT * FROM daily_rows WHERE table_suffix NOT IN (SELECT table_suffix FROM latest_notices)
    UNION ALL BY NAME
    SELECT n.table_suffix, r.* EXCLUDE (notice_id, table_suffix)
    FROM restated_events r JOIN latest_notices n USING (notice_id)
),
city_map AS (
    SELECT region, replace(city, '"', '') AS city, tv_region, lat, lng
    FROM city_territories
    QUALIFY row_number() OVER (PARTITION BY region, replace(city, '"', '') ORDER BY line_no) = 1
),
edited_map AS (
    SELECT * FROM (
        SELECT region, city, tv_region, lat, lng
        FROM (
            SELECT *, NULL AS edit_id FROM city_map
            UNION ALL BY NAME
            SELECT * REPLACE (replace(city, '"', '') AS city) FROM map_edits
        )
        QUALIFY row_number() OVER (PARTITION BY region, city ORDER BY edit_id DESC NULLS LAST) = 1
    )
    WHERE tv_region IS NOT NULL
),
mapped AS (SELECT DISTINCT tv_region FROM city_map),
rated AS (SELECT * FROM tv_households WHERE households > 0 AND tv_region IN (SELECT tv_region FROM mapped)),
usable_stores AS (SELECT * FROM stores WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
checked_flights AS (
    SELECT *,
        list_distinct(coalesce(test_regions, [])) AS test_arm,
        list_distinct(coalesce(control_regions, [])) AS control_arm,
        CASE
            WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'bad_dates'
            WHEN len(test_arm) = 0 OR len(control_arm) = 0 THEN 'empty_arm'
            WHEN list_has_any(test_arm, control_arm) THEN 'arms_overlap'
            ELSE 'valid'
        END AS status
    FROM flights
),
valid_flights AS (SELECT * FROM checked_flights WHERE status = 'valid'),
members AS (
    SELECT flight_id, start_date, end_date, 'test' AS arm, unnest(test_arm) AS tv_region FROM valid_flights
    UNION ALL
    SELECT flight_id, start_date, end_date, 'control', unnest(control_arm) FROM valid_flights
),
airings AS (SELECT * FROM members WHERE arm = 'test'),
source_rows AS (SELECT * FROM daily_rows),
used_map AS (SELECT * FROM city_map),
{sessions},
home AS (SELECT * FROM labelled WHERE country = 'United Kingdom'),
placed AS (SELECT * FROM home WHERE city <> '(not set)'),
by_grain AS (
    SELECT *, date_trunc(grain, dt)::DATE AS bucket FROM labelled, (VALUES ('day'), ('week'), ('month')) g(grain)
),
daily_sessions AS (SELECT dt, tv_region, count(session_id) AS sessions FROM labelled GROUP BY ALL),
member_sessions AS (
    SELECT m.flight_id, m.arm, m.tv_region,
        coalesce(sum(sessions) FILTER (dt < start_date), 0)::BIGINT AS in_baseline,
        coalesce(sum(sessions) FILTER (dt >= start_date), 0)::BIGINT AS in_flight
    FROM members m
    LEFT JOIN daily_sessions d ON d.tv_region = m.tv_region AND dt BETWEEN start_date - 28 AND end_date
    GROUP BY ALL
),
metric_values AS (
    SELECT dt, tv_region,
        unnest(['sessions', 'new_users', 'engaged_sessions', 'transactions', 'revenue']) AS metric,
        unnest([(session_id IS NOT NULL)::INT, is_new_user, engaged, transactions, exact_revenue]) AS amount
    FROM labelled
)
