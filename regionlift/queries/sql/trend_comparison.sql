WITH aligned AS (
    SELECT tv_region, user_pseudo_id, lag > 0 AS is_prior, grain, date_trunc(grain, dt + lag)::DATE AS bucket
    FROM labelled, (VALUES (0), (364)) l(lag), (VALUES ('day'), ('week'), ('month')) g(grain)
    WHERE dt + lag BETWEEN '2025-04-01' AND '2025-06-30'
)
SELECT grain, bucket, tv_region,
    count(DISTINCT user_pseudo_id) FILTER (NOT is_prior) AS users,
    count(DISTINCT user_pseudo_id) FILTER (is_prior) AS prior_users,
    users / nullif(prior_users, 0) - 1 AS users_growth
FROM aligned GROUP BY grain, bucket, tv_region
