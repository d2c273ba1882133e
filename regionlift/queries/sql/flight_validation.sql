SELECT flight_id, status, len(test_arm)::INT AS test_size, len(control_arm)::INT AS control_size,
    (
        SELECT count(DISTINCT name) FROM unnest(test_arm || control_arm) names(name)
        WHERE name NOT IN (SELECT tv_region FROM mapped)
    )::INT AS unknown_names,
    if(status = 'valid', end_date - start_date + 1, NULL)::INT AS days,
    if(status = 'valid', (
        SELECT count(DISTINCT tv_region) FROM airings a
        WHERE list_contains(f.control_arm, a.tv_region) AND a.start_date <= f.end_date
            AND a.end_date >= f.start_date - 28
    ), NULL)::INT AS spoiled_controls
FROM checked_flights f
