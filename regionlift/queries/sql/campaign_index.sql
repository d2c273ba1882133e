WITH days AS (
    SELECT *, unnest(generate_series(start_date - 28, end_date + 14, INTERVAL 1 DAY))::DATE AS date FROM members
),
series AS (
    SELECT flight_id, arm, date,
        CASE WHEN date < start_date THEN 'baseline' WHEN date <= end_date THEN 'flight' ELSE 'carryover' END AS phase,
        {measures}
    FROM days d LEFT JOIN labelled l ON l.tv_region = d.tv_region AND dt = date GROUP BY ALL
)
SELECT flight_id, arm, date, phase, sessions, revenue,
    100 * sessions / nullif(sum(if(phase = 'baseline', sessions, 0)) OVER own / 28, 0) AS sessions_index,
    100 * revenue / nullif(sum(if(phase = 'baseline', revenue, 0)::DECIMAL(38, 2)) OVER own / 28, 0) AS revenue_index
FROM series WINDOW own AS (PARTITION BY flight_id, arm)
