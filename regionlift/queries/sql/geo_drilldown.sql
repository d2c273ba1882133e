WITH monthly AS (SELECT *, date_trunc('month', dt)::DATE AS month FROM labelled)
SELECT month, 'world' AS level, '(all)' AS country, '(all)' AS region, '(all)' AS city, {measures}
FROM monthly GROUP BY month
UNION ALL SELECT month, 'country', country, '(all)', '(all)', {measures} FROM monthly GROUP BY month, country
UNION ALL SELECT month, 'region', country, region, '(all)', {measures} FROM monthly GROUP BY month, country, region
UNION ALL SELECT month, 'city', country, region, city, {measures} FROM monthly GROUP BY month, country, region, city
