WITH nearest AS (
    SELECT region, city, store_id, {distance} AS km
    FROM city_map a, usable_stores b
    WHERE km <= 40
    QUALIFY row_number() OVER (PARTITION BY region, city ORDER BY round(km, 9), store_id) = 1
),
served AS (SELECT * FROM placed JOIN nearest USING (region, city))
SELECT store_id, store_name, places, sessions, users, transactions, revenue, farthest_km
FROM (
    SELECT store_id, store_name, count(DISTINCT (region, city)) FILTER (city IS NOT NULL) AS places,
        max(km) AS farthest_km, {measures}
    FROM usable_stores LEFT JOIN served USING (store_id) GROUP BY ALL
)
