SELECT event_ts::DATE AS alert_date, event_ts AS alert_time, event_id, mag, alert_level,
       tsunami AS tsunami_flag, place, latitude, longitude
FROM live_quakes JOIN levels ON mag >= from_mag AND mag < below_mag
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_ts, event_id ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
