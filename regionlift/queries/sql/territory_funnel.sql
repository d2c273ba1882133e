WITH timed AS (
    SELECT DISTINCT dt, session_id, event_name, event_timestamp AS moment
    FROM flat_events WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
depths AS (
    SELECT a.dt, a.session_id,
        max(1 + (b.moment IS NOT NULL)::INT + (c.moment IS NOT NULL)::INT + (d.moment IS NOT NULL)::INT) AS depth
    FROM timed a
    LEFT JOIN timed b
        ON b.dt = a.dt AND b.session_id = a.session_id AND b.event_name = 'add_to_cart' AND b.moment >= a.moment
    LEFT JOIN timed c
        ON c.dt = a.dt AND c.session_id = a.session_id AND c.event_name = 'begin_checkout' AND c.moment >= b.moment
    LEFT JOIN timed d
        ON d.dt = a.dt AND d.session_id = a.session_id AND d.event_name = 'purchase' AND d.moment >= c.moment
    WHERE a.event_name = 'view_item'
    GROUP BY a.dt, a.session_id
),
marked AS (
    SELECT s.tv_region, coalesce(depth, 0) AS depth,
        EXISTS (FROM airings f WHERE f.tv_region = s.tv_region AND s.dt BETWEEN start_date AND end_date) AS on_air
    FROM labelled s LEFT JOIN depths d ON d.dt = s.dt AND d.session_id = s.session_id
    WHERE s.session_id IS NOT NULL
),
counted AS (
    SELECT tv_region, on_air, step, count(*) FILTER (depth >= step) AS sessions
    FROM marked, (VALUES (0), (1), (2), (3), (4)) k(step) GROUP BY tv_region, on_air, step
)
SELECT *, sessions / nullif(lag(sessions) OVER (PARTITION BY tv_region, on_air ORDER BY step), 0) AS step_rate
FROM counted
