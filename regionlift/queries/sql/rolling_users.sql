WITH days AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS date FROM labelled),
reach AS (SELECT tv_region, user_pseudo_id, age, dt + age::INT AS date FROM labelled, range(28) r(age))
SELECT tv_region, date,
    count(DISTINCT user_pseudo_id) FILTER (age < 1) AS users_1d,
    count(DISTINCT user_pseudo_id) FILTER (age < 7) AS users_7d,
    count(DISTINCT user_pseudo_id) AS users_28d
FROM (SELECT DISTINCT tv_region FROM labelled) CROSS JOIN days LEFT JOIN reach USING (tv_region, date)
GROUP BY ALL
