SELECT partition_no, count(*) AS records, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS lost_offsets,
       max(sent_at) AS last_sent_at
FROM (
    SELECT *, offset_no - lag(offset_no) OVER w - 1 AS skipped
    FROM messages
    WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no)
)
GROUP BY ALL
