SELECT zone_id, depth_band, count(*) AS event_count FROM zoned GROUP BY ALL
