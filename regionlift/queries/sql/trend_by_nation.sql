SELECT *, {rates}
FROM (SELECT grain, bucket, region AS nation, {measures} FROM by_grain WHERE country = 'United Kingdom' GROUP BY ALL)
