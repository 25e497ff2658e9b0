SELECT event_id, station_id, event_id || '#' || station_id || '#' || time_ms AS row_key,
       network_code, time_ms AS timestamp_ms, mag
FROM stations, (
    SELECT *
    FROM features
    WHERE feed = '2.5_day' AND event_id IS NOT NULL AND mag >= 2.5 AND time_ms <> 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at, poll_id, feature_no) = 1
)
