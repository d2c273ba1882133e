WITH hits AS (
    SELECT *, revenue / nullif(transactions, 0) AS aov
    FROM (SELECT region, city, tv_region, {measures} FROM placed WHERE contains(lower(city), 'ford') GROUP BY ALL)
)
SELECT region, city,
    row_number() OVER (ORDER BY round(aov, 6) DESC NULLS LAST, sessions DESC, region, city)::INT AS position,
    tv_region, sessions, transactions, revenue, aov
FROM hits QUALIFY position <= 400
