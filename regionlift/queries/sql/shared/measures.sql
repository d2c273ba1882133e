count(DISTINCT session_id || '@' || dt) AS sessions,
count(DISTINCT user_pseudo_id) AS users,
coalesce(sum(is_new_user), 0)::BIGINT AS new_users,
coalesce(sum(engaged), 0)::BIGINT AS engaged_sessions,
coalesce(sum(transactions), 0)::BIGINT AS transactions,
round(coalesce(sum(exact_revenue), 0), 2)::DOUBLE AS revenue
