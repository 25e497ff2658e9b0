SELECT depth_band AS region_code, window_start::DATE AS stat_date, window_start,
       count(*) AS event_count, max(mag) AS max_mag,
       round(avg(mag)::DECIMAL(20, 10), 2)::DOUBLE AS avg_mag,
       round(avg(depth_km)::DECIMAL(20, 10), 2)::DOUBLE AS avg_depth,
       sum(tsunami)::BIGINT AS tsunami_count
FROM closed_window_rows
GROUP BY depth_band, window_start
QUALIFY window_start = max(window_start) OVER (PARTITION BY depth_band, stat_date)
