SELECT round(min(mag)::DECIMAL(20, 10), 2)::DOUBLE AS min_mag,
       round(max(mag)::DECIMAL(20, 10), 2)::DOUBLE AS max_mag,
       round(avg(mag)::DECIMAL(20, 10), 2)::DOUBLE AS mean_mag
FROM clean
