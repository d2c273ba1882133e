WITH cells AS (
    SELECT flight_id, k.metric, days_after, end_date,
        round(sum(if(arm = 'test' AND dt < start_date, amount, 0)), 2)::DOUBLE AS test_base,
        round(sum(if(arm = 'control' AND dt < start_date, amount, 0)), 2)::DOUBLE AS control_base,
        round(sum(if(arm = 'test' AND dt > end_date, amount, 0)), 2)::DOUBLE AS test_flight,
        round(sum(if(arm = 'control' AND dt > end_date, amount, 0)), 2)::DOUBLE AS control_flight
    FROM members m
    CROSS JOIN (VALUES ('sessions'), ('transactions'), ('revenue')) k(metric)
    CROSS JOIN (VALUES (7), (14), (28)) h(days_after)
    LEFT JOIN metric_values v
        ON v.metric = k.metric AND v.tv_region = m.tv_region AND dt BETWEEN start_date - 28 AND end_date + days_after
    GROUP BY ALL
)
SELECT flight_id, metric, days_after, test_flight AS test_after, control_flight AS control_after, {uplift},
    coalesce(end_date + days_after <= (SELECT max(dt) FROM flat_events), false) AS complete
FROM cells
