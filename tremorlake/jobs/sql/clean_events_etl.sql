SELECT event_id, mag, depth_km, latitude, longitude, depth_band,
       CASE WHEN mag < 2.5 THEN 'micro' WHEN mag < 4 THEN 'minor' WHEN mag < 5 THEN 'light'
            WHEN mag < 6 THEN 'moderate' WHEN mag < 7 THEN 'strong' ELSE 'major' END AS mag_class,
       coalesce(gap, 180) AS gap, coalesce(rms, 0) AS rms, coalesce(nst, 0) AS nst, sig,
       coalesce(tsunami, 0) AS tsunami_flag, coalesce(net, 'unknown') AS net, time_iso
FROM live_quakes
WHERE latitude + longitude + depth_km IS NOT NULL
