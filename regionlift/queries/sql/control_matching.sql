WITH days AS (
    SELECT f.*, start_date - n::INT AS date,
        (SELECT coalesce(sum(sessions), 0) FROM daily_sessions WHERE dt = start_date - n::INT
            AND tv_region IN test_arm) AS y
    FROM valid_flights f, range(1, 57) r(n)
),
scored AS (
    SELECT flight_id, m.tv_region, m.tv_region IN control_arm AS in_control, start_date, end_date,
        if(min(y) < max(y) AND min(coalesce(sessions, 0)) < max(coalesce(sessions, 0)),
            corr(y, coalesce(sessions, 0)), NULL)
            AS correlation
    FROM days CROSS JOIN mapped m LEFT JOIN daily_sessions d ON d.tv_region = m.tv_region AND dt = date
    WHERE m.tv_region NOT IN test_arm GROUP BY ALL
)
SELECT flight_id, tv_region, correlation, in_control,
    NOT EXISTS (
        FROM airings a WHERE a.tv_region = s.tv_region AND a.start_date <= s.end_date
            AND a.end_date >= s.start_date - 56
    ) AS clean,
    row_number() OVER (PARTITION BY flight_id ORDER BY round(correlation, 6) DESC NULLS LAST, tv_region)::INT
        AS position
FROM scored s
