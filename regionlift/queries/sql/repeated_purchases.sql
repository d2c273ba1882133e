WITH reports AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY dt, event_timestamp NULLS FIRST, amount DESC)
        AS nth
    FROM flat_events WHERE is_purchase AND sid IS NOT NULL AND transaction_id NOT IN ('', '(not set)')
)
SELECT transaction_id, count(*) AS purchases, count(DISTINCT user_pseudo_id) AS users,
    min(dt) AS first_date, max(dt) AS last_date, round(sum(amount), 2)::DOUBLE AS counted_revenue,
    round(sum(amount) FILTER (nth > 1), 2)::DOUBLE AS excess_revenue
FROM reports GROUP BY transaction_id HAVING count(*) > 1
