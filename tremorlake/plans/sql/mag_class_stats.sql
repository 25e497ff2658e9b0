SELECT mag_class, round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_mag, count(*) AS event_count
FROM clean
GROUP BY ALL
