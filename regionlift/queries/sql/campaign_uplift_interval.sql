WITH own AS (
    SELECT flight_id, user_pseudo_id,
        count(*) FILTER (arm = 'test' AND dt < start_date) AS tb,
        count(*) FILTER (arm = 'control' AND dt < start_date) AS cb,
        count(*) FILTER (arm = 'test' AND dt >= start_date) AS tf,
        count(*) FILTER (arm = 'control' AND dt >= start_date) AS cf
    FROM members JOIN labelled USING (tv_region)
    WHERE session_id IS NOT NULL AND dt BETWEEN start_date - 28 AND end_date GROUP BY ALL
),
totals AS (
    SELECT flight_id, nullif(sum(tb), 0) AS tb, nullif(sum(cb), 0) AS cb, nullif(sum(tf), 0) AS tf, nullif(sum(cf), 0)
        AS cf
    FROM own GROUP BY ALL
),
errors AS (
    SELECT flight_id, count(*) AS users, any_value(t.tf * t.cb / (t.tb * t.cf)) AS ratio,
        sqrt(sum((o.tf / t.tf - o.tb / t.tb - o.cf / t.cf + o.cb / t.cb) ^ 2)) AS std_error
    FROM own o JOIN totals t USING (flight_id) GROUP BY ALL
)
SELECT flight_id, coalesce(users, 0) AS users, ratio - 1 AS uplift, std_error,
    ratio * exp(-1.96 * std_error) - 1 AS uplift_low, ratio * exp(1.96 * std_error) - 1 AS uplift_high
FROM valid_flights LEFT JOIN errors USING (flight_id)
