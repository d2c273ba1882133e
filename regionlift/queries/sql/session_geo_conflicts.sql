SELECT l.dt, l.session_id,
    count(DISTINCT nullif(e.country, '(not set)'))::INT AS n_countries,
    count(DISTINCT nullif(e.region, '(not set)'))::INT AS n_regions,
    count(DISTINCT nullif(e.city, '(not set)'))::INT AS n_cities,
    l.country, l.region, l.city, l.tv_region,
    bool_or(
        coalesce(e.country, '(not set)') = l.country AND coalesce(e.region, '(not set)') = l.region
        AND coalesce(e.city, '(not set)') = l.city
    ) AS seen_together
FROM labelled l JOIN flat_events e ON e.dt = l.dt AND e.session_id IS NOT DISTINCT FROM l.session_id
    AND e.sid IS NOT NULL
GROUP BY ALL HAVING greatest(n_countries, n_regions, n_cities) > 1
