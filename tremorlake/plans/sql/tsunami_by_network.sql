SELECT net, count(*) AS tsunami_events,
       round(avg(mag)::DECIMAL(20, 10), 2)::DOUBLE AS avg_mag,
       round(avg(depth_km)::DECIMAL(20, 10), 1)::DOUBLE AS avg_depth, max(mag) AS max_mag
FROM clean
WHERE tsunami = 1
GROUP BY ALL
