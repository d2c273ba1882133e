SELECT dt, user_pseudo_id, event_timestamp, event_name, sid, country, region, city, engaged, purchase_revenue,
    src, med, gclid
FROM flat_events
