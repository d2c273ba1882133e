WITH g AS (
    SELECT date, tv_region, sum(sessions) AS s, sum(engaged_sessions) AS e, sum(transactions) AS t, sum(users) AS u,
        sum(revenue::DECIMAL(38, 2)) AS r
    FROM location_mart GROUP BY ALL
),
c AS (
    SELECT date, tv_region, sum(sessions) AS s, sum(engaged_sessions) AS e, sum(transactions) AS t, sum(users) AS u,
        sum(revenue::DECIMAL(38, 2)) AS r
    FROM channel_mart GROUP BY ALL
),
visitors AS (SELECT dt AS date, tv_region, count(DISTINCT user_pseudo_id) AS true_users FROM labelled GROUP BY ALL)
SELECT date, tv_region, g.s::BIGINT AS geo_sessions, c.s::BIGINT AS channel_sessions,
    g.t::BIGINT AS geo_transactions, c.t::BIGINT AS channel_transactions,
    g.r::DOUBLE AS geo_revenue, c.r::DOUBLE AS channel_revenue,
    g.u::BIGINT AS geo_users, c.u::BIGINT AS channel_users, true_users,
    coalesce(g.s = c.s AND g.e = c.e AND g.t = c.t, false) AS agree
FROM g FULL JOIN c USING (date, tv_region) LEFT JOIN visitors USING (date, tv_region)
