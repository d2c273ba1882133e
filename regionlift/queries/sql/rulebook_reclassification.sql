WITH relabelled AS (
    SELECT *, coalesce((
        SELECT arg_min(r.channel, rule_no) FROM channel_rulebook r
        WHERE (mediums IS NULL OR len(list_filter(mediums, lambda entry: lower(entry) = m)) > 0)
            AND (source_words IS NULL OR len(list_filter(source_words, lambda entry: contains(s, lower(entry)))) > 0)
            AND (NOT needs_gclid OR gclid IS NOT NULL)
    ), 'Unassigned') AS new_channel
    FROM labelled
)
SELECT channel, new_channel, sessions, users, transactions, revenue
FROM (SELECT channel, new_channel, {measures} FROM relabelled GROUP BY ALL)
