WITH activity AS (
    SELECT user_pseudo_id, sum(n)::BIGINT AS n_events, sum(n) / (SELECT count(*) FROM flat_events) AS event_share,
        count(*) AS active_days, max(n) AS peak_day_events
    FROM (SELECT user_pseudo_id, dt, count(*) AS n FROM flat_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_pseudo_id HAVING peak_day_events >= 50 OR event_share > 0.01
),
habits AS (SELECT user_pseudo_id, tv_region, {measures} FROM labelled GROUP BY ALL)
SELECT activity.*, coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(transactions), 0)::BIGINT AS transactions,
    first(tv_region ORDER BY sessions DESC, tv_region) AS main_tv_region
FROM activity LEFT JOIN habits USING (user_pseudo_id) GROUP BY ALL
