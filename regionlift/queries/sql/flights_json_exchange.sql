WITH bodies AS (
    SELECT file_id, exported_at, (CASE WHEN json_valid(body) THEN body::JSON END) -> '$[*]' AS entries FROM flight_files
),
objects AS (
    SELECT file_id, exported_at, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM bodies
),
offered AS (
    SELECT try_cast(entry ->> 'id' AS BIGINT) AS flight_id, entry ->> 'name' AS flight_name,
        try_strptime(entry ->> 'start', '%Y-%m-%d')::DATE AS start_date,
        try_strptime(entry ->> 'end', '%Y-%m-%d')::DATE AS end_date,
        try_cast(entry -> 'test' AS VARCHAR[]) AS test_regions,
        try_cast(entry -> 'control' AS VARCHAR[]) AS control_regions,
        file_id, exported_at, place
    FROM objects
),
winners AS (
    SELECT * EXCLUDE (exported_at, place) FROM offered
    WHERE flight_id IS NOT NULL AND start_date <= end_date
        AND len(list_distinct(test_regions)) > 0 AND len(list_distinct(control_regions)) > 0
        AND NOT list_has_any(test_regions, control_regions)
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY exported_at DESC, file_id DESC, place DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM winners)
