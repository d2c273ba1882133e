WITH positions AS (
    SELECT flight_id, start_date - 7 * back::INT AS moved_start, end_date - 7 * back::INT AS moved_end
    FROM (SELECT *, unnest(range(1, end_date - start_date + 28)) AS back FROM valid_flights)
    WHERE moved_end < start_date
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY back) <= 26
),
cells AS (
    SELECT flight_id, moved_start,
        coalesce(sum(sessions) FILTER (arm = 'test' AND dt < moved_start), 0) AS test_base,
        coalesce(sum(sessions) FILTER (arm = 'control' AND dt < moved_start), 0) AS control_base,
        coalesce(sum(sessions) FILTER (arm = 'test' AND dt >= moved_start), 0) AS test_flight,
        coalesce(sum(sessions) FILTER (arm = 'control' AND dt >= moved_start), 0) AS control_flight
    FROM positions JOIN members USING (flight_id) JOIN daily_sessions USING (tv_region)
    WHERE dt BETWEEN moved_start - 28 AND moved_end
        AND moved_start - 28 >= (SELECT min(dt) FROM flat_events) AND moved_end <= (SELECT max(dt) FROM flat_events)
    GROUP BY ALL
)
SELECT flight_id, count(uplift) AS trials, avg(uplift) AS bias, stddev_samp(uplift) AS noise,
    2.8 * stddev_samp(uplift) AS detectable_uplift
FROM valid_flights LEFT JOIN (SELECT *, {uplift} FROM cells) USING (flight_id)
GROUP BY flight_id
