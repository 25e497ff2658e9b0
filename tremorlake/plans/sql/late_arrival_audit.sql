WITH marked AS (
    SELECT sent_at::DATE AS sent_date, time_bucket(INTERVAL 5 MINUTE, event_ts) AS slide,
           max(event_ts) OVER (
               ORDER BY epoch_us(sent_at) // 30000000
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS mark
    FROM live_quakes
    WHERE event_ts IS NOT NULL
), judged AS (
    SELECT sent_date,
           CASE WHEN slide + INTERVAL 10 MINUTE <= mark THEN 2
                WHEN slide + INTERVAL 5 MINUTE <= mark THEN 1 ELSE 0 END AS missed
    FROM marked
)
SELECT sent_date, count(*) AS messages, count(*) FILTER (missed = 0) AS on_time,
       count(*) FILTER (missed = 1) AS half_lost, count(*) FILTER (missed = 2) AS lost
FROM judged
GROUP BY ALL
