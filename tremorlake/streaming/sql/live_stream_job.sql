WITH held (output, day, mag) AS (
    SELECT 'monitor', event_ts::DATE, mag FROM live_quakes
    UNION ALL
    SELECT 'alerts', event_ts::DATE, last(mag ORDER BY sent_at, partition_no, offset_no)
    FROM live_quakes
    WHERE mag >= 4 AND event_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY event_ts, event_id
    UNION ALL
    SELECT 'region_stats', window_start::DATE, last(mag ORDER BY window_start, mag)
    FROM closed_window_rows
    GROUP BY window_start::DATE, depth_band
)
SELECT output, day, count(*) AS stored_rows, max(mag) AS max_mag FROM held GROUP BY ALL
