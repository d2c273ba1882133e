WITH source_rows AS (SELECT * FROM web_events WHERE table_suffix BETWEEN '20240401' AND '20250629'),
{sessions}
SELECT * FROM stacked_marts
