WITH lags AS (FROM (VALUES ('previous', 91), ('year_ago', 364)) l(comparison, lag)),
days AS (
    SELECT grain, day, date_trunc(grain, day)::DATE AS bucket
    FROM (SELECT DATE '2025-04-01' + n::INT AS day FROM range(91) r(n)), (VALUES ('day'), ('week'), ('month')) g(grain)
),
tagged AS (
    SELECT *, 'tv_region' AS dimension, tv_region AS label FROM labelled
    UNION ALL
    SELECT *, 'nation', region FROM home
),
measured AS (
    SELECT *, {rates} FROM (
        SELECT shift, dimension, label, grain, bucket, {measures}
        FROM tagged CROSS JOIN (VALUES (0), (91), (364)) s(shift) JOIN days ON day = dt + shift GROUP BY ALL
    )
),
grid AS (
    SELECT DISTINCT comparison, lag, dimension, label, grain, bucket
    FROM (SELECT DISTINCT comparison, lag, dimension, label FROM lags JOIN measured ON shift IN (0, lag)), days
)
SELECT g.comparison, g.dimension, g.label, g.grain, g.bucket,
    unnest([
        'sessions', 'users', 'new_users', 'engaged_sessions', 'transactions', 'revenue',
        'engagement_rate', 'conversion_rate', 'revenue_per_session', 'aov'
    ]) AS metric,
    unnest([
        coalesce(a.sessions, 0), coalesce(a.users, 0), coalesce(a.new_users, 0), coalesce(a.engaged_sessions, 0),
        coalesce(a.transactions, 0), coalesce(a.revenue, 0),
        a.engagement_rate, a.conversion_rate, a.revenue_per_session, a.aov
    ]) AS value,
    unnest([
        coalesce(b.sessions, 0), coalesce(b.users, 0), coalesce(b.new_users, 0), coalesce(b.engaged_sessions, 0),
        coalesce(b.transactions, 0), coalesce(b.revenue, 0),
        b.engagement_rate, b.conversion_rate, b.revenue_per_session, b.aov
    ]) AS prior_value
FROM grid g
LEFT JOIN measured a
    ON a.shift = 0 AND a.dimension = g.dimension AND a.label = g.label AND a.grain = g.grain AND a.bucket = g.bucket
LEFT JOIN measured b
    ON b.shift = g.lag AND b.dimension = g.dimension AND b.label = g.label AND b.grain = g.grain AND b.bucket = g.bucket
