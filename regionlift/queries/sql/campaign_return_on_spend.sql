WITH scopes AS (
    SELECT flight_id, tv_region AS scope, [tv_region] AS names FROM airings
    UNION ALL
    SELECT flight_id, '(all)', test_arm FROM valid_flights
),
cells AS (
    SELECT s.flight_id, scope, k.metric,
        round(sum(if(list_contains(names, m.tv_region) AND dt < start_date, amount, 0)), 2)::DOUBLE AS test_base,
        round(sum(if(arm = 'control' AND dt < start_date, amount, 0)), 2)::DOUBLE AS control_base,
        round(sum(if(list_contains(names, m.tv_region) AND dt >= start_date, amount, 0)), 2)::DOUBLE AS test_flight,
        round(sum(if(arm = 'control' AND dt >= start_date, amount, 0)), 2)::DOUBLE AS control_flight
    FROM scopes s
    JOIN members m ON m.flight_id = s.flight_id
    CROSS JOIN (VALUES ('sessions'), ('revenue')) k(metric)
    LEFT JOIN metric_values v
        ON v.metric = k.metric AND v.tv_region = m.tv_region AND dt BETWEEN start_date - 28 AND end_date
    GROUP BY ALL
),
gains AS (
    SELECT flight_id, scope,
        max(incremental) FILTER (metric = 'sessions') AS incremental_sessions,
        max(incremental) FILTER (metric = 'revenue') AS incremental_revenue
    FROM (SELECT *, {uplift} FROM cells) GROUP BY ALL
),
lines AS (
    SELECT s.flight_id, scope, coalesce(l.spend, 0)::DECIMAL(38, 6) AS amount, coalesce(l.impacts, 0) AS seen,
        coalesce(list_contains(names, l.tv_region) AND l.date BETWEEN start_date AND end_date, false) AS counted
    FROM scopes s
    JOIN valid_flights f ON f.flight_id = s.flight_id
    LEFT JOIN flight_spend l ON l.flight_id = s.flight_id
),
costs AS (
    SELECT flight_id, scope,
        round(sum(if(counted, amount, 0)), 2)::DOUBLE AS spend,
        sum(if(counted, seen, 0))::BIGINT AS impacts,
        round(sum(if(counted, 0, amount)), 2)::DOUBLE AS other_spend
    FROM lines GROUP BY flight_id, scope
)
SELECT flight_id, scope AS tv_region, spend, impacts, if(scope = '(all)', other_spend, NULL) AS unmatched_spend,
    incremental_sessions, incremental_revenue,
    if(spend > 0, incremental_sessions / spend, NULL) AS sessions_per_pound,
    if(spend > 0, incremental_revenue / spend, NULL) AS revenue_per_pound
FROM gains JOIN costs USING (flight_id, scope)
