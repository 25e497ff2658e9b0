WITH RECURSIVE shocks AS (
    SELECT event_id, mag, time_ms, radians(latitude) AS north, radians(longitude) AS east
    FROM current_reports
    WHERE event_type = 'earthquake' AND mag + time_ms IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
), parents AS (
    SELECT c.event_id, first(p.event_id ORDER BY p.mag DESC, p.time_ms, p.event_id) AS parent_id
    FROM shocks c JOIN shocks p ON p.mag >= c.mag AND p.time_ms < c.time_ms
    WHERE c.time_ms - p.time_ms
          <= 86400000 * 10 ** if(p.mag >= 6.5, 0.032 * p.mag + 2.7389, 0.5409 * p.mag - 0.547)
      AND 6371 * acos(greatest(-1, least(1, sin(p.north) * sin(c.north)
                                            + cos(p.north) * cos(c.north) * cos(p.east - c.east))))
          <= 10 ** (0.1238 * p.mag + 0.983)
    GROUP BY c.event_id
), chains AS (
    SELECT event_id, event_id AS mainshock_id, 0 AS generation
    FROM shocks ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT parents.event_id, mainshock_id, generation + 1
    FROM parents JOIN chains ON parent_id = chains.event_id
)
SELECT event_id, mag, time_ms, parent_id, mainshock_id, generation,
       count(*) OVER (PARTITION BY mainshock_id) AS sequence_events
FROM shocks JOIN chains USING (event_id) LEFT JOIN parents USING (event_id)
