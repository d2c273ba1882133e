WITH periods(period, first_day, last_day) AS (VALUES
    ('all', DATE '0001-01-01', DATE '9999-12-31'),
    ('current', DATE '2025-04-01', DATE '2025-06-30'),
    ('previous', DATE '2024-12-31', DATE '2025-03-31'),
    ('year_ago', DATE '2024-04-02', DATE '2024-07-01')
)
SELECT *, {rates}
FROM (SELECT period, {measures} FROM periods LEFT JOIN home ON dt BETWEEN first_day AND last_day GROUP BY ALL)
