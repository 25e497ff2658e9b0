SELECT event_id, mag, place, depth_band, depth_km, net, tsunami AS tsunami_flag, event_ts
FROM live_quakes
