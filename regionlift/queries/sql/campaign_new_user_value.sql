WITH acquisitions AS (
    SELECT user_pseudo_id, dt AS acquired_on, tv_region FROM labelled
    WHERE is_new_user = 1 AND user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY dt, session_id) = 1
),
phases AS (
    SELECT *, 'baseline' AS phase, start_date - 28 AS first_day, start_date - 1 AS last_day FROM members
    UNION ALL SELECT *, 'flight', start_date, end_date FROM members
)
SELECT flight_id, arm, phase, count(DISTINCT a.user_pseudo_id) AS acquired,
    count(DISTINCT a.user_pseudo_id) FILTER (dt > acquired_on) AS returned,
    count(DISTINCT a.user_pseudo_id) FILTER (transactions > 0) AS buyers,
    round(coalesce(sum(exact_revenue), 0), 2)::DOUBLE AS revenue, revenue / nullif(acquired, 0) AS revenue_per_user
FROM phases p
LEFT JOIN acquisitions a ON a.tv_region = p.tv_region AND acquired_on BETWEEN first_day AND last_day
LEFT JOIN labelled l ON l.user_pseudo_id = a.user_pseudo_id AND dt BETWEEN acquired_on AND acquired_on + 59
GROUP BY flight_id, arm, phase
