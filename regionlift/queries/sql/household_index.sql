WITH measured AS (
    SELECT tv_region, households, {measures} FROM rated LEFT JOIN labelled USING (tv_region) GROUP BY ALL
),
listed AS (
    SELECT tv_region, households,
        unnest(['sessions', 'users', 'new_users', 'engaged_sessions', 'transactions', 'revenue']) AS metric,
        unnest([sessions, users, new_users, engaged_sessions, transactions, revenue])::DECIMAL(38, 2) AS amount
    FROM measured
)
SELECT tv_region, metric, households, amount::DOUBLE AS value, 1000 * amount / households AS per_1k,
    100 * (amount / households) / nullif(sum(amount) OVER nation / sum(households) OVER nation, 0) AS household_index
FROM listed WINDOW nation AS (PARTITION BY metric)
