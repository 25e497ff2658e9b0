SELECT zone_id, count(*) AS n_events,
       round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_mag,
       round(max(mag)::DECIMAL(20, 10), 3)::DOUBLE AS max_mag,
       round(avg(depth_km)::DECIMAL(20, 10), 1)::DOUBLE AS avg_depth_km,
       round(avg(latitude)::DECIMAL(20, 10), 2)::DOUBLE AS centroid_lat,
       round(avg(longitude)::DECIMAL(20, 10), 2)::DOUBLE AS centroid_lon
FROM zoned
GROUP BY ALL
