SELECT src, med, has_gclid, channel, sessions, transactions, revenue,
    sessions / nullif(sum(sessions) OVER (PARTITION BY channel), 0) AS channel_share
FROM (SELECT src, med, gclid IS NOT NULL AS has_gclid, channel, {measures} FROM labelled GROUP BY ALL)
