SELECT partition_no, offset_no, event_id, mag, depth_km, net, coalesce(place, 'Unknown') AS place,
       coalesce(left(time_iso, 19), '') AS time_text,
       CASE WHEN mag >= 7 THEN 'MAJOR EVENT' WHEN mag >= 5 THEN 'SIGNIFICANT' ELSE '' END AS mark
FROM messages
WHERE well_formed
