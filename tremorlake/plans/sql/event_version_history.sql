SELECT event_id, updated_ms, row_number() OVER w::INT AS version_no,
       lead(updated_ms) OVER w AS superseded_ms, mag, depth_km, status,
       lag(mag) OVER w AS previous_mag, mag - lag(mag) OVER w AS mag_change, copies
FROM (
    SELECT *, count(*) OVER same_version AS copies
    FROM reports
    WHERE event_id IS NOT NULL AND updated_ms IS NOT NULL
    WINDOW same_version AS (PARTITION BY event_id, updated_ms)
    QUALIFY report_id = max(report_id) OVER same_version
)
WINDOW w AS (PARTITION BY event_id ORDER BY updated_ms)
