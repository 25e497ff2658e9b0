WITH reread AS (
    SELECT partition_no, offset_no, event_id, well_formed,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN event_type IS DISTINCT FROM 'earthquake' THEN 'not_earthquake'
                WHEN mag IS NULL THEN 'no_mag'
                WHEN latitude + longitude IS NULL THEN 'no_position'
                WHEN depth_km IS NULL THEN 'no_depth' END AS old_reason,
           lower(trim(event_type, ' ')) AS loose_type,
           [try_cast(regexp_replace((doc -> path)::VARCHAR, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE)
            FOR path IN ['$.mag', '$.latitude', '$.longitude', '$.depth_km']] AS numbers
    FROM messages
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN loose_type IS DISTINCT FROM 'earthquake' THEN 'not_earthquake'
                   WHEN numbers[1] IS NULL THEN 'no_mag'
                   WHEN numbers[2] + numbers[3] IS NULL THEN 'no_position'
                   WHEN numbers[4] IS NULL THEN 'no_depth' END AS new_reason,
           if(new_reason IS NULL, numbers, NULL) AS shown
    FROM reread
    WHERE old_reason IS NOT NULL
)
SELECT partition_no, offset_no, old_reason, new_reason,
       if(new_reason IS NULL, event_id, NULL) AS event_id,
       shown[1] AS mag, shown[2] AS latitude, shown[3] AS longitude, shown[4] AS depth_km,
       CASE WHEN shown[4] < 70 THEN 'shallow' WHEN shown[4] < 300 THEN 'intermediate'
            WHEN shown[4] >= 300 THEN 'deep' END AS depth_band
FROM judged
