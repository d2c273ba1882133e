WITH listed AS (
    SELECT region, city, tv_region, dt >= '2025-04-01' AS is_current,
        unnest(['sessions', 'revenue']) AS metric, unnest([(session_id IS NOT NULL)::INT, exact_revenue]) AS amount
    FROM placed WHERE dt BETWEEN '2024-12-31' AND '2025-06-30'
),
compared AS (
    SELECT metric, region, city, tv_region,
        round(sum(if(is_current, amount, 0)), 2) AS later, round(sum(if(is_current, 0, amount)), 2) AS earlier
    FROM listed GROUP BY ALL
)
SELECT metric, if(later > earlier, 'gainer', 'decliner') AS direction,
    row_number() OVER (PARTITION BY metric, later > earlier ORDER BY abs(later - earlier) DESC, region, city)::INT
        AS position,
    region, city, tv_region, later::DOUBLE AS current_value, earlier::DOUBLE AS previous_value,
    (later - earlier)::DOUBLE AS delta, delta / nullif(earlier, 0) AS delta_ratio
FROM compared WHERE later <> earlier QUALIFY position <= 20
