SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), event_id AS msg_key,
       CASE WHEN event_id IS NULL OR station_id IS NULL OR timestamp_ms IS NULL THEN 'incomplete'
            WHEN timestamp_ms < epoch_ms(TIMESTAMP '2024-03-17' - INTERVAL 180 DAY) THEN 'expired'
            WHEN reading_id IN (SELECT reading_id FROM waveform_records) THEN 'stored'
            ELSE 'superseded' END AS outcome
FROM (SELECT *, count(*) AS copies FROM waveform_readings GROUP BY ALL)
