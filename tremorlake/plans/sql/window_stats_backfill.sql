SELECT CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate'
            ELSE 'deep' END AS region_code,
       window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS event_count, max(mag) AS max_mag,
       round(avg(mag)::DECIMAL(20, 10), 2)::DOUBLE AS avg_mag,
       round(avg(depth_km)::DECIMAL(20, 10), 2)::DOUBLE AS avg_depth,
       sum(tsunami)::BIGINT AS tsunami_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM reports
    WHERE event_type = 'earthquake' AND mag IS NOT NULL AND event_ts IS NOT NULL
)
GROUP BY ALL
