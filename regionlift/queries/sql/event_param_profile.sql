WITH entries AS (
    SELECT event_name, id, unnest(event_params) AS entry FROM (SELECT *, row_number() OVER () AS id FROM daily_rows)
)
SELECT event_name, entry.key AS param_key, count(*) AS entries, count(DISTINCT id) AS n_events,
    count(DISTINCT id) / (SELECT count(*) FROM daily_rows d WHERE d.event_name = e.event_name) AS coverage,
    count(entry.value.string_value) AS text_values, count(entry.value.int_value) AS int_values,
    count(coalesce(entry.value.float_value, entry.value.double_value)) AS real_values,
    count(*) FILTER (
        entry.value.string_value IS NULL AND entry.value.int_value IS NULL
        AND entry.value.float_value IS NULL AND entry.value.double_value IS NULL
    ) AS no_values,
    max(length(entry.value.string_value))::INT AS longest_text
FROM entries e WHERE entry.key IS NOT NULL GROUP BY event_name, param_key
