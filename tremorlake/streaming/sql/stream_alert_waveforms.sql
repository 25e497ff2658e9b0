SELECT DISTINCT event_id, event_ts AS alert_time, reading_id, station_id,
       (timestamp_ms * 1000 - epoch_us(event_ts)) // 1000 AS delay_ms, bhz, bhn, bhe
FROM (SELECT DISTINCT event_id, event_ts FROM live_quakes WHERE mag >= 4)
JOIN waveform_readings USING (event_id)
WHERE epoch_ms(timestamp_ms) BETWEEN event_ts AND event_ts + INTERVAL 30 MINUTE
