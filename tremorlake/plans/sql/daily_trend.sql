SELECT event_ts::DATE AS event_date, count(*) AS daily_count,
       round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE AS avg_mag, max(mag) AS max_mag
FROM clean
WHERE time_iso <> ''
GROUP BY ALL
ORDER BY event_date DESC NULLS LAST
LIMIT 30
