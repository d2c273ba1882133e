SELECT table_suffix, try_strptime(table_suffix, '%Y%m%d')::DATE AS dt, count(*) AS n_events,
    min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM web_events WHERE table_suffix BETWEEN '20240401' AND '20250629' GROUP BY table_suffix
