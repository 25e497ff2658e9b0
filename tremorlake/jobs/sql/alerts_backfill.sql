SELECT event_ts::DATE AS alert_date, event_ts AS alert_time, event_id, mag, alert_level,
       tsunami AS tsunami_flag, place, latitude, longitude
FROM reports JOIN levels ON mag >= from_mag AND mag < below_mag
WHERE event_type = 'earthquake' AND event_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY event_ts, event_id)
