SELECT dt, session_id, country, region, city, tv_region, lat, lng FROM labelled
