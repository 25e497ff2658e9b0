SELECT event_id, updated_ms, poll_id, fetched_at, mag, status, depth_km
FROM features
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id, updated_ms ORDER BY fetched_at, poll_id, feature_no) = 1
