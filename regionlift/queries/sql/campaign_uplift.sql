WITH cells AS (
    SELECT flight_id, k.metric,
        round(sum(if(arm = 'test' AND dt < start_date, amount, 0)), 2)::DOUBLE AS test_base,
        round(sum(if(arm = 'control' AND dt < start_date, amount, 0)), 2)::DOUBLE AS control_base,
        round(sum(if(arm = 'test' AND dt >= start_date, amount, 0)), 2)::DOUBLE AS test_flight,
        round(sum(if(arm = 'control' AND dt >= start_date, amount, 0)), 2)::DOUBLE AS control_flight
    FROM members m
    CROSS JOIN (VALUES ('sessions'), ('new_users'), ('engaged_sessions'), ('transactions'), ('revenue')) k(metric)
    LEFT JOIN metric_values v
        ON v.metric = k.metric AND v.tv_region = m.tv_region AND dt BETWEEN start_date - 28 AND end_date
    GROUP BY ALL
)
SELECT *, {uplift} FROM cells
