SELECT station_id, epoch_ms(timestamp_ms)::DATE AS reading_date,
       station_id IN (SELECT station_id FROM stations) AS listed,
       count(*) AS records, count(DISTINCT event_id) AS events, avg(snr) AS avg_snr,
       avg(completeness_pct) AS avg_completeness, sum(gaps_count)::BIGINT AS total_gaps
FROM waveform_records
GROUP BY station_id, reading_date
