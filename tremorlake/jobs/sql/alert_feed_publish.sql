SELECT run_id, event_id, poll_id, mag, alert_level, place, time_ms, tsunami, longitude, latitude,
       depth_km
FROM features JOIN levels ON mag >= from_mag AND mag < below_mag
WHERE feed = '4.5_day' AND event_id IS NOT NULL AND mag >= 4.5
QUALIFY row_number() OVER (
    PARTITION BY run_id, event_id ORDER BY fetched_at, poll_id, feature_no) = 1
