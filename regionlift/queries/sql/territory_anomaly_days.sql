WITH days AS (SELECT unnest(generate_series(min(dt) + 56, max(dt), INTERVAL 1 DAY))::DATE AS date FROM flat_events),
history AS (
    SELECT m.tv_region, date,
        max(coalesce(sessions, 0)) FILTER (weeks_back = 0) AS sessions,
        median(coalesce(sessions, 0)) FILTER (weeks_back > 0) AS usual
    FROM mapped m CROSS JOIN days CROSS JOIN range(9) r(weeks_back)
    LEFT JOIN daily_sessions d ON d.tv_region = m.tv_region AND dt = date - 7 * weeks_back::INT
    GROUP BY ALL
)
SELECT *, (sessions - usual) / sqrt(usual + 1) AS score,
    CASE WHEN score > 4 THEN 'spike' WHEN score < -4 THEN 'drop' ELSE 'normal' END AS flag,
    EXISTS (FROM airings a WHERE a.tv_region = h.tv_region AND date BETWEEN start_date AND end_date) AS on_air
FROM history h
