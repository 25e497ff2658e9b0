WITH binned AS (SELECT floor(mag::DECIMAL(20, 10) * 10)::INT AS mag_tenths FROM current_quakes)
SELECT *, log10(events_at_least) AS log10_at_least
FROM (
    SELECT mag_tenths, count(*) AS events,
           (SELECT count(*) FROM binned o WHERE o.mag_tenths >= b.mag_tenths) AS events_at_least
    FROM binned b
    GROUP BY mag_tenths
)
