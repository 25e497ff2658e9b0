SELECT depth_band, event_date, mag, event_id, mag_class, latitude, longitude, depth_km, net, gap,
       rms, nst, sig, tsunami_flag, time_iso
FROM table_rows
QUALIFY report_id = max(report_id) OVER (PARTITION BY depth_band, event_date, mag, event_id)
