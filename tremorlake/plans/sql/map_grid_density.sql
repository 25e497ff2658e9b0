SELECT (floor(latitude) - (latitude = 90)::INT)::INT AS cell_lat,
       ((floor(longitude) + 180) % 360 - 180)::INT AS cell_lon,
       count(*) AS events, max(mag) AS max_mag, avg(mag) AS avg_mag,
       count(*) FILTER (tsunami = 1) AS tsunami_events,
       first(event_id ORDER BY mag DESC, event_id) AS strongest_event
FROM current_quakes
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
