WITH alerts AS (
    SELECT event_id, alert_level, mag, sent_at, from_mag,
           max(from_mag) OVER (
               PARTITION BY event_id ORDER BY sent_at, partition_no, offset_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM live_quakes JOIN levels ON mag >= from_mag AND mag < below_mag
    WHERE event_id IS NOT NULL
)
SELECT event_id, alerts.alert_level, levels.alert_level AS previous_level, mag, sent_at
FROM alerts LEFT JOIN levels ON levels.from_mag = reached
WHERE reached IS NULL OR alerts.from_mag > reached
