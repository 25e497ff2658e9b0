SELECT event_id, mag, alert_level, count(station_id) AS records,
       count(DISTINCT station_id) AS stations, max(peak) AS peak_amplitude,
       first(station_id ORDER BY peak DESC, station_id) FILTER (peak IS NOT NULL) AS peak_station
FROM current_reports
JOIN levels ON mag >= from_mag AND mag < below_mag
LEFT JOIN (
    SELECT event_id, station_id, greatest(abs(bhz), abs(bhn), abs(bhe)) AS peak
    FROM waveform_records
) USING (event_id)
WHERE event_type = 'earthquake'
GROUP BY ALL
