SELECT * EXCLUDE (run_id, feed, fetched_at) FROM features
