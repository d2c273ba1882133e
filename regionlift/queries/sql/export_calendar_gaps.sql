WITH dated AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS date, starts_with(table_suffix, 'intraday_') AS intraday
    FROM web_events
),
counted AS (
    SELECT date, count(*) FILTER (NOT intraday) AS daily_rows, count(*) FILTER (intraday) AS intraday_rows
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated)
    LEFT JOIN dated USING (date) GROUP BY date
)
SELECT *, ['missing', 'daily', 'intraday_only', 'both'][1 + sign(daily_rows) + 2 * sign(intraday_rows)] AS status,
    if(status = 'both', intraday_rows / daily_rows, NULL) AS intraday_coverage,
    (SELECT max(date) FROM counted e WHERE e.daily_rows > 0 AND e.date <= c.date) AS last_daily_date
FROM counted c
