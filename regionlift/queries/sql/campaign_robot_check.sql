WITH heavy AS (
    SELECT user_pseudo_id
    FROM (SELECT user_pseudo_id, dt, count(*) AS n FROM flat_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_pseudo_id
    HAVING max(n) >= 50 OR 100 * sum(n) > (SELECT count(*) FROM flat_events)
),
counted AS (
    SELECT 'all' AS traffic, dt, tv_region, session_id FROM labelled
    UNION ALL
    SELECT 'ordinary', dt, tv_region, session_id FROM labelled ANTI JOIN heavy USING (user_pseudo_id)
),
cells AS (
    SELECT flight_id, m.traffic,
        count(session_id) FILTER (arm = 'test' AND dt < start_date) AS test_base,
        count(session_id) FILTER (arm = 'control' AND dt < start_date) AS control_base,
        count(session_id) FILTER (arm = 'test' AND dt >= start_date) AS test_flight,
        count(session_id) FILTER (arm = 'control' AND dt >= start_date) AS control_flight
    FROM (SELECT *, unnest(['all', 'ordinary']) AS traffic FROM members) m
    LEFT JOIN counted c
        ON c.traffic = m.traffic AND c.tv_region = m.tv_region AND dt BETWEEN start_date - 28 AND end_date
    GROUP BY ALL
)
SELECT *, {uplift} FROM cells
