SELECT report_id, event_id, mag AS label, depth_km, gap, rms, nst, sig, latitude, longitude,
       tsunami_flag, depth_band
FROM model_rows
