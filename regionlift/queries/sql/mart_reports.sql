WITH source_rows AS (SELECT * FROM web_events WHERE table_suffix BETWEEN '20240401' AND '20250629'),
{sessions},
reported AS (
    SELECT report, date, tv_region, channel,
        if(report = 'city', region, '(all)') AS region, if(report = 'city', city, '(all)') AS city,
        unnest(['sessions', 'new_users', 'engaged_sessions', 'transactions', 'revenue']) AS metric,
        unnest([sessions, new_users, engaged_sessions, transactions, revenue::VARCHAR::DECIMAL(36, 2)]) AS amount
    FROM stacked_marts
    JOIN (VALUES ('territory', 'geo_daily'), ('city', 'geo_daily'), ('channel', 'geo_channel_daily')) r(report, mart)
        USING (mart)
    WHERE tv_region <> 'Non-UK' AND (report <> 'city' OR city <> '(not set)')
),
compared AS (
    SELECT report, comparison, metric, tv_region, region, city, channel,
        sum(if(date >= '2025-04-01', amount, 0)) AS now, sum(if(date < '2025-04-01', amount, 0)) AS earlier
    FROM reported, (VALUES ('previous', 90), ('year_ago', 364)) l(comparison, lag)
    WHERE amount IS NOT NULL
        AND (date BETWEEN '2025-04-01' AND '2025-06-29' OR date + lag BETWEEN '2025-04-01' AND '2025-06-29')
    GROUP BY ALL
)
SELECT * EXCLUDE (now, earlier), now::DOUBLE AS value, earlier::DOUBLE AS prior_value, (now - earlier)::DOUBLE AS delta,
    rank() OVER (PARTITION BY report, comparison, metric ORDER BY now - earlier DESC) AS gain_rank
FROM compared
