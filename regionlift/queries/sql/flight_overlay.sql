SELECT dt AS date, tv_region, sessions, revenue,
    (SELECT count(*) FROM valid_flights WHERE dt BETWEEN start_date AND end_date)::INT AS running_flights,
    len(airing)::INT AS airing_flights, len(airing) > 0 AS on_air, airing[1] AS first_flight_id
FROM (
    SELECT *, (
        SELECT coalesce(list(flight_id ORDER BY start_date, flight_id), []) FROM airings a
        WHERE a.tv_region = d.tv_region AND dt BETWEEN start_date AND end_date
    ) AS airing
    FROM (SELECT dt, tv_region, {measures} FROM home GROUP BY ALL) d
)
