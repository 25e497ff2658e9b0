SELECT net, depth_band, count(*) AS total_events,
       round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_magnitude,
       max(mag) AS max_magnitude, sum(tsunami_flag)::BIGINT AS tsunami_events
FROM clean
GROUP BY ALL
ORDER BY total_events DESC, net, depth_band
LIMIT 10
