WITH candidates AS (
    SELECT *
    FROM messages
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated_ms DESC NULLS LAST, sent_at DESC, partition_no DESC, offset_no DESC) = 1
), actions AS (
    SELECT event_id,
           CASE WHEN s.report_id IS NULL THEN 'inserted'
                WHEN c.offset_no IS NULL THEN 'untouched'
                WHEN c.updated_ms IS NULL OR c.updated_ms <= s.updated_ms THEN 'ignored'
                ELSE 'updated' END AS action
    FROM current_reports s FULL JOIN candidates c USING (event_id)
)
SELECT event_id, action, updated_ms, mag, depth_km, latitude, longitude, time_iso, status
FROM actions JOIN candidates USING (event_id)
WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT event_id, action, updated_ms, mag, depth_km, latitude, longitude, time_iso, status
FROM actions JOIN current_reports USING (event_id)
WHERE action IN ('ignored', 'untouched')
