SELECT partition_no, offset_no, sent_at, event_id,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN event_type IS DISTINCT FROM 'earthquake' THEN 'not_earthquake'
            WHEN mag IS NULL THEN 'no_mag'
            WHEN latitude + longitude IS NULL THEN 'no_position'
            WHEN depth_km IS NULL THEN 'no_depth' END AS reason
FROM messages
WHERE reason IS NOT NULL
