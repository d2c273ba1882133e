SELECT dt, session_id, channel FROM labelled
