WITH measured (check_id, value) AS (
    SELECT 'V1', count(*)::DOUBLE FROM event_messages
    UNION ALL SELECT 'V2', count(*) - count(mag) FROM clean
    UNION ALL SELECT 'V3', count(depth_band) FROM clean
    UNION ALL SELECT 'V4', count(DISTINCT (depth_band, event_date, mag, event_id)) FROM table_rows
    UNION ALL SELECT 'V5', count(DISTINCT event_id) FROM scoring_log
    UNION ALL SELECT 'V6', count(DISTINCT event_ts || event_id)
              FROM reports WHERE event_type = 'earthquake' AND mag >= 4
    UNION ALL SELECT 'V7a', sqrt(avg(miss * miss)) FROM newest_scores
    UNION ALL SELECT 'V7b', 1 - sum(miss * miss) / nullif(regr_sxx(miss, actual_mag), 0)
              FROM newest_scores
    UNION ALL SELECT 'V7c', avg(abs(miss)) FROM newest_scores
    UNION ALL SELECT 'V8', nullif(least(count(*), 100), 0) FROM clean
    UNION ALL SELECT 'V9a', least(count(DISTINCT net), 5) FROM clean
    UNION ALL SELECT 'V9b', count(DISTINCT mag_class) FROM clean
    UNION ALL SELECT 'V9c', count(DISTINCT depth_band) FROM clean
    UNION ALL SELECT 'V9d', least(count(DISTINCT hour(event_ts)), 5) FROM clean
    UNION ALL SELECT 'V9e', count(DISTINCT net) FROM clean WHERE tsunami = 1
    UNION ALL SELECT 'V10', count(*) FROM clean
)
SELECT *,
       (CASE check_id WHEN 'V2' THEN value = 0
                      WHEN 'V3' THEN value = (SELECT count(*) FROM clean)
                      WHEN 'V7a' THEN value < 0.65
                      WHEN 'V7b' THEN value > 0.70
                      WHEN 'V7c' THEN value < 0.45
                      WHEN 'V8' THEN value = 100
                      WHEN 'V10' THEN value > 500
                      ELSE value > 0 END) IS TRUE AS passed
FROM measured
