SELECT report_id, event_id, net, mag, avg(mag) OVER w AS mean_mag,
       stddev_samp(mag) OVER w AS std_mag, latitude, longitude
FROM clean
WINDOW w AS (PARTITION BY net)
QUALIFY mag > mean_mag + 2 * std_mag AND mag > min(mag) OVER w
