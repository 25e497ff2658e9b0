SELECT event_id || '#' || station_id || '#' || timestamp_ms AS row_key, bhz, bhn, bhe,
       sampling_rate, units, network_code, snr, gaps_count, completeness_pct
FROM waveform_records
WHERE timestamp_ms >= epoch_ms(TIMESTAMP '2024-03-17' - INTERVAL 180 DAY)
