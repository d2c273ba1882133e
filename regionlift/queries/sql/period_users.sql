WITH counted AS (
    SELECT date_trunc('quarter', dt)::DATE AS quarter, tv_region, channel,
        count(session_id) AS sessions, count(DISTINCT user_pseudo_id) AS users
    FROM labelled GROUP BY quarter, CUBE (tv_region, channel)
)
SELECT quarter, coalesce(tv_region, '(all)') AS tv_region, coalesce(channel, '(all)') AS channel, sessions, users,
    summed_daily_users, summed_daily_users / nullif(users, 0) AS overcount
FROM (
    SELECT *, (
        SELECT sum(m.users) FROM channel_mart m
        WHERE date_trunc('quarter', date) = quarter
            AND coalesce(m.tv_region = c.tv_region, true) AND coalesce(m.channel = c.channel, true)
    )::BIGINT AS summed_daily_users
    FROM counted c
)
