SELECT dt, session_id, src, med, gclid, touches FROM labelled
