SELECT depth_band, count(*) AS event_count FROM clean GROUP BY ALL
