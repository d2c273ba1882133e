WITH weekly AS (
    SELECT date_trunc('week', dt) AS week, tv_region, sum(sessions) AS sessions
    FROM daily_sessions SEMI JOIN mapped USING (tv_region) GROUP BY ALL
),
shares AS (
    SELECT a.tv_region AS territory_a, b.tv_region AS territory_b, c.tv_region AS territory_c, week,
        sum(if(w.tv_region IN (a.tv_region, b.tv_region, c.tv_region), sessions, 0)) / nullif(sum(sessions), 0) AS share
    FROM mapped a JOIN mapped b ON a.tv_region < b.tv_region JOIN mapped c ON b.tv_region < c.tv_region
    LEFT JOIN weekly w ON true GROUP BY ALL
),
arms AS (
    SELECT territory_a, territory_b, territory_c, avg(share) AS mean_share,
        stddev_samp(share) / nullif(avg(share), 0) AS noise
    FROM shares GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(noise, 6) NULLS LAST, territory_a, territory_b, territory_c)::INT
    AS position
FROM arms
