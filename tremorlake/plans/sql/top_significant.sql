SELECT row_number() OVER (ORDER BY sig DESC NULLS LAST, report_id)::INT AS position,
       report_id, event_id, mag, depth_km, depth_band, net, sig, tsunami_flag, time_iso
FROM clean
QUALIFY position <= 10
