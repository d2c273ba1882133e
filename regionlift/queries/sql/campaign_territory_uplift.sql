WITH controls AS (
    SELECT flight_id, sum(in_baseline) AS control_base, sum(in_flight) AS control_flight
    FROM member_sessions WHERE arm = 'control' GROUP BY ALL
)
SELECT flight_id, tv_region, in_baseline AS test_base, in_flight AS test_flight, {uplift},
    if(households > 0, 1000 * incremental / households, NULL) AS incremental_per_1k
FROM member_sessions JOIN controls USING (flight_id) LEFT JOIN tv_households USING (tv_region)
WHERE arm = 'test'
