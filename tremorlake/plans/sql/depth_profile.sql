SELECT depth_band, count(*) AS n,
       round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_mag,
       round(avg(depth_km)::DECIMAL(20, 10), 1)::DOUBLE AS avg_depth,
       round(avg(gap)::DECIMAL(20, 10), 1)::DOUBLE AS avg_gap,
       round(avg(rms)::DECIMAL(20, 10), 3)::DOUBLE AS avg_rms,
       max(mag) AS max_mag
FROM clean
GROUP BY ALL
