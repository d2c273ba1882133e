WITH source_rows AS (SELECT *, list_transform(event_params, lambda p: p.key) AS keys FROM web_events),
distinct_rows AS (
    SELECT table_suffix, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM web_events) GROUP BY ALL
)
SELECT table_suffix, count(*) AS n_rows, count(*) - any_value(n) AS repeated_rows,
    count(*) FILTER (user_pseudo_id IS NULL) AS no_user,
    count(*) FILTER (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL) AS no_sid,
    count(*) FILTER (event_timestamp IS NULL) AS no_timestamp,
    count(*) FILTER (
        len(list_filter(keys, lambda k: k = 'ga_session_id')) > 1
            OR len(list_filter(keys, lambda k: k = 'session_engaged')) > 1
    ) AS repeated_keys,
    count(*) FILTER (geo.city IS NULL OR geo.city IN ('', '(not set)')) AS no_city,
    count(*) FILTER (event_name = 'purchase' AND ecommerce.purchase_revenue IS NULL) AS purchases_without_amount
FROM source_rows JOIN distinct_rows USING (table_suffix) GROUP BY table_suffix
