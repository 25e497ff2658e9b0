SELECT partition_no, lag(offset_no) OVER w + 1 AS first_lost, offset_no - 1 AS last_lost,
       offset_no - lag(offset_no) OVER w - 1 AS lost_count,
       lag(sent_at) OVER w AS sent_before, sent_at AS sent_after
FROM messages
WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY lost_count > 0
