SELECT station_id, count(*) FILTER (NOT kept) AS expired_rows, count(*) FILTER (kept) AS kept_rows,
       min(timestamp_ms) FILTER (kept) AS oldest_kept_ms
FROM (
    SELECT *, timestamp_ms >= epoch_ms(TIMESTAMP '2024-03-17' - INTERVAL 180 DAY) AS kept
    FROM waveform_records
)
GROUP BY ALL
