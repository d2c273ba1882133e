WITH earlier AS (SELECT table_suffix, count(*) AS n FROM daily_rows GROUP BY ALL),
later AS (
    WITH source_rows AS (SELECT * FROM restated_export),
    {sessions}
    SELECT table_suffix, count(*) AS n, count(*) FILTER (is_purchase) AS purchases, round(sum(amount), 2) AS revenue
    FROM flat_events GROUP BY ALL
)
SELECT table_suffix, notice_id, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
    coalesce(purchases, 0) AS purchases_after, coalesce(revenue, 0)::DOUBLE AS revenue_after
FROM earlier FULL JOIN latest_notices USING (table_suffix) LEFT JOIN later USING (table_suffix)
