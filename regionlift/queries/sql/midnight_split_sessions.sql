WITH visits AS (
    SELECT session_id, count(*) AS pieces, min(dt) AS first_date, max(dt) AS last_date,
        arg_min(channel, dt) AS first_channel, arg_max(channel, dt) AS last_channel
    FROM labelled WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
)
SELECT visits.*, sum(transactions) FILTER (dt > first_date)::BIGINT AS later_transactions,
    round(sum(exact_revenue) FILTER (dt > first_date), 2)::DOUBLE AS later_revenue,
    round(sum(if(channel <> first_channel, exact_revenue, 0)), 2)::DOUBLE AS moved_revenue
FROM visits JOIN labelled USING (session_id) GROUP BY ALL
