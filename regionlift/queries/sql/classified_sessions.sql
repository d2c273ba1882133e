SELECT dt, session_id, user_pseudo_id, country, region, city, engaged, is_new_user, transactions,
    exact_revenue::DOUBLE AS revenue, src, med, gclid, tv_region, channel
FROM labelled
