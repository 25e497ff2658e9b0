WITH cleaned AS (
    SELECT * FROM live_quakes WHERE latitude + longitude + depth_km IS NOT NULL
)
SELECT unnest(['clean_events', 'clustered_events']) AS stage, count(*) AS row_count
FROM cleaned
UNION ALL
SELECT 'events_table',
       count(DISTINCT (depth_band, coalesce(event_ts::DATE, DATE '2024-03-17'), mag, event_id))
FROM cleaned
WHERE event_id IS NOT NULL AND (event_ts IS NOT NULL OR coalesce(time_iso, '') = '')
UNION ALL
SELECT 'alerts', count(DISTINCT (event_ts, event_id))
FROM live_quakes
WHERE mag >= 4 AND event_ts IS NOT NULL AND event_id IS NOT NULL
