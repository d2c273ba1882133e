SELECT month, region, city, tv_region, sessions, transactions, revenue, revenue / nullif(transactions, 0) AS aov
FROM (SELECT date_trunc('month', dt)::DATE AS month, region, city, tv_region, {measures} FROM placed GROUP BY ALL)
