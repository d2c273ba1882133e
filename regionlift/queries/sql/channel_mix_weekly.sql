SELECT week, tv_region, channel, sessions, revenue,
    sessions / nullif(sum(sessions) OVER mix, 0) AS session_share,
    revenue / nullif(sum(revenue::DECIMAL(38, 2)) OVER mix, 0) AS revenue_share
FROM (SELECT date_trunc('week', dt)::DATE AS week, tv_region, channel, {measures} FROM labelled GROUP BY ALL)
WINDOW mix AS (PARTITION BY week, tv_region)
