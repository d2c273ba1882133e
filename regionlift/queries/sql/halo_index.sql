WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(dt)), max(dt), INTERVAL 7 DAY))::DATE AS week FROM home
),
halo AS (SELECT *, date_trunc('week', dt)::DATE AS week FROM home WHERE channel IN ('Direct', 'Organic Search')),
counted AS (
    SELECT tv_region, week, count(session_id) AS halo_sessions
    FROM (SELECT DISTINCT tv_region FROM home) CROSS JOIN weeks LEFT JOIN halo USING (tv_region, week) GROUP BY ALL
)
SELECT *,
    sum(if(week BETWEEN '2024-04-01' AND '2024-06-30', halo_sessions, 0)) OVER (PARTITION BY tv_region) / 13
        AS baseline_mean,
    100 * halo_sessions / nullif(baseline_mean, 0) AS halo_index
FROM counted
