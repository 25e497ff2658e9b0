SELECT count(*) AS raw_messages, count(doc) AS parsed,
       count(*) FILTER (event_type = 'earthquake') AS earthquakes,
       count(*) FILTER (is_valid) AS valid,
       count(DISTINCT event_id) FILTER (is_valid) AS distinct_events
FROM (
    SELECT *,
           event_type = 'earthquake' AND mag + latitude + longitude + depth_km IS NOT NULL
               AS is_valid
    FROM messages
)
