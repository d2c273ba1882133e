SELECT month, old_tv_region, new_tv_region, cities, sessions, users, transactions, revenue
FROM (
    SELECT date_trunc('month', dt)::DATE AS month, h.tv_region AS old_tv_region,
        coalesce(e.tv_region, 'UK - Other') AS new_tv_region, count(DISTINCT (region, city)) AS cities, {measures}
    FROM home h LEFT JOIN edited_map e USING (region, city) GROUP BY ALL
)
WHERE old_tv_region <> new_tv_region
