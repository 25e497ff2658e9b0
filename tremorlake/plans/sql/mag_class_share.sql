SELECT mag_class, count(*) AS event_count,
       round((100 * count(*) / (SELECT count(*) FROM clean))::DECIMAL(20, 10), 2)::DOUBLE AS pct
FROM clean
GROUP BY mag_class
