WITH places AS (SELECT region, city, tv_region, {measures} FROM placed GROUP BY ALL),
scoped AS (SELECT *, unnest(['(all)', tv_region]) AS scope FROM places)
SELECT scope,
    row_number() OVER (PARTITION BY scope ORDER BY revenue DESC, sessions DESC, region, city)::INT AS position,
    region, city, sessions, revenue,
    revenue / nullif(sum(revenue::DECIMAL(38, 2)) OVER (PARTITION BY scope), 0) AS revenue_share
FROM scoped QUALIFY position <= 10
