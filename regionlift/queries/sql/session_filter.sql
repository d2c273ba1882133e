SELECT dt,
    count(sid) AS kept,
    count(*) - count(sid) AS dropped,
    count(sid) FILTER (user_pseudo_id IS NULL) AS kept_without_user,
    count(*) FILTER (sid IS NULL AND is_purchase) AS dropped_purchases,
    round(sum(if(sid IS NULL, amount, 0)), 2)::DOUBLE AS dropped_revenue
FROM flat_events GROUP BY dt
