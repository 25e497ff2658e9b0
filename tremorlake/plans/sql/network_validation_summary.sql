SELECT *, 4 - passed AS failed, 25 * passed::DOUBLE AS pass_rate
FROM (
    SELECT *,
           (no_mag = 0)::INT + (no_location = 0)::INT + (no_time = 0)::INT + (reports > 500)::INT
               AS passed
    FROM (
        SELECT coalesce(net, 'unknown') AS net, count(*) AS reports,
               count(*) - count(mag) AS no_mag,
               count(*) - count(latitude + longitude + depth_km) AS no_location,
               count(*) - count(event_ts) AS no_time
        FROM reports
        WHERE event_type = 'earthquake'
        GROUP BY ALL
    )
)
