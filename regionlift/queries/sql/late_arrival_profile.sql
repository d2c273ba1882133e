WITH waits AS (
    SELECT date_trunc('month', dt)::DATE AS month,
        greatest(0, (make_timestamp(epoch_us(landed_at)) - INTERVAL 9 HOUR)::DATE - dt + 1)::INT AS wait_days,
        count(*) AS n_events, count(*) FILTER (is_purchase) AS purchases, round(sum(amount), 2)::DOUBLE AS revenue
    FROM flat_events GROUP BY ALL
)
SELECT *,
    sum(n_events) OVER (PARTITION BY month ORDER BY wait_days) / sum(n_events) OVER (PARTITION BY month)
        AS landed_share,
    wait_days > 4 AS missed
FROM waits
