SELECT report_id, event_id, mag, depth_km, depth_band, mag_class,
       count(*) OVER (PARTITION BY depth_band) AS band_total
FROM clean
