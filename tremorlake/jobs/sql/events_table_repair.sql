SELECT DISTINCT depth_band, event_date, mag, event_id, first(depth_band) OVER w AS kept_band,
       first(event_date) OVER w AS kept_date, first(mag) OVER w AS kept_mag
FROM table_rows
WINDOW w AS (PARTITION BY event_id ORDER BY updated_ms DESC NULLS LAST, report_id DESC)
QUALIFY (depth_band, event_date, mag) <> (kept_band, kept_date, kept_mag)
