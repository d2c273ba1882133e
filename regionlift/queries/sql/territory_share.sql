SELECT month, tv_region, sessions, revenue,
    sessions / nullif(sum(sessions) OVER (PARTITION BY month), 0) AS session_share,
    revenue / nullif(sum(revenue::DECIMAL(38, 2)) OVER (PARTITION BY month), 0) AS revenue_share,
    rank() OVER (PARTITION BY month ORDER BY revenue DESC)::INT AS revenue_rank
FROM (SELECT date_trunc('month', dt)::DATE AS month, tv_region, {measures} FROM home GROUP BY ALL)
