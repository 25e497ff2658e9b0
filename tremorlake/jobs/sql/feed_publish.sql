SELECT run_id, poll_id, event_id, mag, place, time_ms,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_iso,
       updated_ms, longitude, latitude, depth_km, gap, rms, nst, dmin, sig, net, mag_type,
       event_type, alert, tsunami, felt, status,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ingested_at
FROM published
