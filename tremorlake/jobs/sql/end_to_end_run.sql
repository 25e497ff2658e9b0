WITH quakes AS (
    SELECT * FROM published WHERE event_type = 'earthquake'
), measured AS (
    SELECT *, (depth_km >= 70)::INT + (depth_km >= 300)::INT AS band,
           coalesce(event_ts::DATE, DATE '2024-03-17') AS day
    FROM quakes
    WHERE mag + latitude + longitude + depth_km IS NOT NULL
)
SELECT 'polls' AS stage, count(listed) AS row_count
FROM polls WHERE feed IN ('all_month', 'all_hour')
UNION ALL SELECT 'messages', count(*) FROM published
UNION ALL SELECT 'clean_events', count(*) FROM measured
UNION ALL SELECT 'events_table', count(DISTINCT (band, day, mag, event_id)) FROM measured
UNION ALL SELECT 'alerts', count(DISTINCT event_ts || event_id) FROM quakes WHERE mag >= 4
UNION ALL SELECT 'clustered_events', count(*) FROM measured
