SELECT event_id, partition_no, offset_no, sent_at, updated_ms, mag, time_iso
FROM messages
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, partition_no, offset_no) = 1
