SELECT event_id, origin, updated_ms, mag, depth_km, time_iso, status
FROM (
    SELECT *, 'history' AS origin FROM reports
    UNION ALL BY NAME
    SELECT *, 'live' AS origin FROM messages
)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY updated_ms DESC NULLS LAST, origin = 'live' DESC,
             sent_at DESC, partition_no DESC, offset_no DESC, report_id DESC) = 1
