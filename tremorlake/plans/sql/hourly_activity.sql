SELECT hour(event_ts)::INT AS hour_of_day, count(*) AS events,
       round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_mag, max(mag) AS max_mag
FROM clean
WHERE time_iso <> ''
GROUP BY ALL
