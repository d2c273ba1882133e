WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS doc, doc ->> 'event_date' AS day,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN day ~ '[0-9]+' AND length(day) = 8 AND try_strptime(day, '%Y%m%d') IS NOT NULL THEN 'loaded'
            ELSE 'bad_date'
        END AS status
    FROM export_lines
),
loaded AS (SELECT line_id, status, if(status = 'loaded', doc, NULL) AS event FROM parsed)
SELECT line_id, status,
    strptime(event ->> 'event_date', '%Y%m%d')::DATE AS dt,
    try_cast(event ->> 'event_timestamp' AS BIGINT) AS event_timestamp,
    event ->> 'event_name' AS event_name,
    event ->> 'user_pseudo_id' AS user_pseudo_id,
    try_cast(
        list_filter(json_extract(event, '$.event_params[*]'), lambda p: (p ->> 'key') = 'ga_session_id')[1]
            ->> '$.value.int_value'
        AS BIGINT
    ) AS sid,
    event ->> '$.geo.city' AS city,
    try_cast(event ->> '$.ecommerce.purchase_revenue' AS DOUBLE) AS purchase_revenue,
    event ->> '$.collected_traffic_source.manual_source' AS src
FROM loaded
