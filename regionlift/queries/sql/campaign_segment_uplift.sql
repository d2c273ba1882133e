WITH openings AS (
    SELECT dt, session_id, max(device) AS device,
        hour(timezone('Europe/London', timezone('UTC', make_timestamp(min(event_timestamp))))) AS local_hour
    FROM flat_events WHERE session_id IS NOT NULL GROUP BY dt, session_id
),
segments AS (
    SELECT dt, tv_region, unnest(['daypart', 'device', 'visitor']) AS dimension,
        unnest([
            CASE
                WHEN local_hour IS NULL THEN '(not set)'
                WHEN local_hour BETWEEN 6 AND 8 THEN 'breakfast'
                WHEN local_hour BETWEEN 9 AND 16 THEN 'daytime'
                WHEN local_hour BETWEEN 17 AND 19 THEN 'early peak'
                WHEN local_hour BETWEEN 20 AND 22 THEN 'late peak'
                ELSE 'night'
            END,
            coalesce(device, '(not set)'),
            if(is_new_user = 1, 'new', 'returning')
        ]) AS segment
    FROM labelled JOIN openings USING (dt, session_id)
),
cells AS (
    SELECT flight_id, dimension, segment,
        count(*) FILTER (arm = 'test' AND dt < start_date) AS test_base,
        count(*) FILTER (arm = 'control' AND dt < start_date) AS control_base,
        count(*) FILTER (arm = 'test' AND dt >= start_date) AS test_flight,
        count(*) FILTER (arm = 'control' AND dt >= start_date) AS control_flight
    FROM members JOIN segments USING (tv_region)
    WHERE dt BETWEEN start_date - 28 AND end_date
    GROUP BY ALL
)
SELECT *, {uplift} FROM cells
