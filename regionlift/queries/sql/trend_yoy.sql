WITH series AS (
    SELECT grain, bucket, tv_region, if(grain = 'month', (bucket - INTERVAL 1 YEAR)::DATE, bucket - 364)
        AS prior_bucket,
        {measures}
    FROM by_grain GROUP BY ALL
)
SELECT a.grain, a.bucket, a.tv_region, a.sessions, a.revenue, a.prior_bucket,
    b.sessions AS prior_sessions, b.revenue AS prior_revenue,
    a.sessions / nullif(b.sessions, 0) - 1 AS sessions_growth, a.revenue / nullif(b.revenue, 0) - 1 AS revenue_growth
FROM series a LEFT JOIN series b ON b.grain = a.grain AND b.tv_region = a.tv_region AND b.bucket = a.prior_bucket
