WITH lines AS (
    SELECT * REPLACE (replace(city, '"', '') AS city), contains(city, '"') AS had_quotes FROM city_territories
)
SELECT line_no, city, had_quotes,
    CASE
        WHEN line_no = min(line_no) OVER (PARTITION BY region, city) THEN 'used'
        WHEN l.tv_region = c.tv_region THEN 'repeat'
        ELSE 'conflict'
    END AS status,
    (
        SELECT count(*) FROM city_map o
        WHERE o.lat = l.lat AND o.lng = l.lng AND (o.region <> l.region OR o.city <> l.city)
    )::INT AS aliases,
    l.tv_region IN (SELECT tv_region FROM tv_households WHERE households > 0) AS has_households,
    if(status = 'used', coalesce(traffic, 0), 0) AS sessions
FROM lines l JOIN city_map c USING (region, city)
LEFT JOIN (SELECT region, city, count(session_id) AS traffic FROM home GROUP BY ALL) USING (region, city)
