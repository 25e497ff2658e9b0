SELECT depth_band, event_date, row_number() OVER w::INT AS position, event_id, mag
FROM (SELECT DISTINCT depth_band, event_date, mag, event_id FROM table_rows)
WINDOW w AS (PARTITION BY depth_band, event_date ORDER BY mag DESC, event_id)
QUALIFY position <= 10
