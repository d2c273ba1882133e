WITH cells AS (
    SELECT flight_id, k.channel,
        count(session_id) FILTER (arm = 'test' AND dt < start_date) AS test_base,
        count(session_id) FILTER (arm = 'control' AND dt < start_date) AS control_base,
        count(session_id) FILTER (arm = 'test' AND dt >= start_date) AS test_flight,
        count(session_id) FILTER (arm = 'control' AND dt >= start_date) AS control_flight
    FROM members b
    CROSS JOIN unnest(['Paid Search', 'Paid Social', 'Display', 'Organic Search', 'Organic Social', 'Email',
        'Affiliates', 'Referral', 'Direct', 'Other', 'Halo']) k(channel)
    LEFT JOIN labelled l ON l.tv_region = b.tv_region AND dt BETWEEN start_date - 28 AND end_date
        AND (l.channel = k.channel OR k.channel = 'Halo' AND l.channel IN ('Direct', 'Organic Search'))
    GROUP BY ALL
)
SELECT *, {uplift} FROM cells
