WITH lines AS (
    SELECT 'hotspots' AS section, net || '/' || depth_band AS label, count(*) AS events,
           max(mag) AS max_mag, count(*)::DOUBLE AS weight
    FROM clean GROUP BY 2
    UNION ALL
    SELECT 'classes', mag_class, count(*), max(mag), count(*) FROM clean GROUP BY 2
    UNION ALL
    SELECT 'depths', depth_band, count(*), max(mag), round(avg(mag)::DECIMAL(20, 10), 3)::DOUBLE
    FROM clean GROUP BY 2
    UNION ALL
    SELECT 'hours', strftime(event_ts, '%H'), count(*), max(mag), 0 FROM clean GROUP BY 2
    UNION ALL
    SELECT 'tsunami', net, count(*), max(mag), count(*) FROM clean WHERE tsunami = 1 GROUP BY 2
    UNION ALL
    SELECT 'significant', report_id::VARCHAR, 1, mag, sig FROM clean
    UNION ALL
    SELECT 'days', event_ts::DATE::VARCHAR, count(*), max(mag), epoch(max(event_ts))
    FROM clean GROUP BY 2
)
SELECT section, row_number() OVER w::INT AS line_no, label, events, max_mag
FROM lines
WHERE label IS NOT NULL
WINDOW w AS (PARTITION BY section ORDER BY weight DESC NULLS LAST, label)
QUALIFY CASE WHEN section IN ('hotspots', 'significant') THEN line_no <= 10
             WHEN section = 'days' THEN line_no <= 30 ELSE true END
