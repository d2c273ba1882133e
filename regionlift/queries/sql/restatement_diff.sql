WITH restated_mart AS (
    WITH source_rows AS (SELECT * FROM restated_export),
    {sessions}
    SELECT * FROM location_mart
)
SELECT date, country, region, city, tv_region,
    CASE WHEN o.sessions IS NULL THEN 'added' WHEN n.sessions IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.sessions AS old_sessions, n.sessions AS new_sessions,
    o.transactions AS old_transactions, n.transactions AS new_transactions,
    o.revenue AS old_revenue, n.revenue AS new_revenue, date >= '2025-06-26' AS in_window
FROM location_mart o FULL JOIN restated_mart n USING (date, country, region, city, tv_region)
WHERE (o.sessions, o.users, o.new_users, o.engaged_sessions, o.transactions, o.revenue)
    IS DISTINCT FROM (n.sessions, n.users, n.new_users, n.engaged_sessions, n.transactions, n.revenue)
