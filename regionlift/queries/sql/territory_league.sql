WITH sales AS (SELECT tv_region, round(sum(exact_revenue), 2) AS amount FROM home GROUP BY ALL),
nation AS (SELECT 1000 * sum(amount) / sum(households) AS per_1k FROM rated LEFT JOIN sales USING (tv_region))
SELECT tv_region, row_number() OVER (ORDER BY amount DESC, tv_region)::INT AS position, amount::DOUBLE AS revenue,
    amount / nullif(sum(amount) OVER (), 0) AS revenue_share,
    1000 * amount / households AS revenue_per_1k,
    100 * revenue_per_1k / nullif((SELECT per_1k FROM nation), 0) AS revenue_index
FROM sales LEFT JOIN rated USING (tv_region)
