WITH days AS (
    SELECT dt, tv_region, {measures} FROM home WHERE dt BETWEEN '2024-12-31' AND '2025-06-30' GROUP BY ALL
),
grid AS (SELECT DISTINCT tv_region, DATE '2025-04-01' + n::INT AS date FROM days, range(91) r(n)),
paired AS (
    SELECT g.tv_region, date, date - 91 AS prior_date,
        coalesce(a.sessions, 0) AS sessions, coalesce(a.revenue, 0) AS revenue,
        coalesce(b.sessions, 0) AS prior_sessions, coalesce(b.revenue, 0) AS prior_revenue
    FROM grid g
    LEFT JOIN days a ON a.tv_region = g.tv_region AND a.dt = date
    LEFT JOIN days b ON b.tv_region = g.tv_region AND b.dt = date - 91
)
SELECT *, sum(sessions) OVER so_far::BIGINT AS sessions_to_date,
    sum(prior_sessions) OVER so_far::BIGINT AS prior_sessions_to_date,
    sessions_to_date / nullif(prior_sessions_to_date, 0) - 1 AS growth_to_date
FROM paired WINDOW so_far AS (PARTITION BY tv_region ORDER BY date)
