engaged_sessions / nullif(sessions, 0) AS engagement_rate,
transactions / nullif(sessions, 0) AS conversion_rate,
revenue / nullif(sessions, 0) AS revenue_per_session,
revenue / nullif(transactions, 0) AS aov
