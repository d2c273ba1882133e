WITH places AS (
    SELECT region, city, min(dt) AS first_date, max(dt) AS last_date, {measures}
    FROM placed WHERE tv_region = 'UK - Other' GROUP BY ALL
)
SELECT region, city, row_number() OVER busiest::INT AS position, sessions, revenue, first_date, last_date,
    sum(sessions) OVER busiest / nullif(sum(sessions) OVER (), 0) AS covered_share,
    (SELECT min(city) FROM city_map c WHERE c.region = p.region AND lower(trim(c.city, ' ')) = lower(trim(p.city, ' ')))
        AS similar_city
FROM places p WINDOW busiest AS (ORDER BY sessions DESC, region, city)
