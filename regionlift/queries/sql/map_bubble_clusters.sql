WITH RECURSIVE numbered AS (SELECT *, row_number() OVER (ORDER BY region, city) AS id FROM city_map),
neighbours AS (SELECT a.id AS here, b.id AS there FROM numbered a, numbered b WHERE {distance} <= 8),
reach(id, other) AS (
    SELECT id, id FROM numbered UNION SELECT id, there FROM reach JOIN neighbours ON here = other
),
clustered AS (SELECT * FROM numbered JOIN (SELECT id, min(other) AS cluster FROM reach GROUP BY id) USING (id)),
shapes AS (
    SELECT cluster, arg_min(region, id) AS region, arg_min(city, id) AS city, count(*) AS cities,
        count(DISTINCT tv_region) AS territories, avg(lat) AS lat, avg(lng) AS lng
    FROM clustered GROUP BY cluster
),
traffic AS (SELECT cluster, {measures} FROM clustered LEFT JOIN home USING (region, city) GROUP BY cluster)
SELECT region, city, cities, territories, lat, lng, sessions, users, revenue FROM shapes JOIN traffic USING (cluster)
