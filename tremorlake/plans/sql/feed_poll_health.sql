WITH asked AS (
    SELECT feed, date_trunc('hour', fetched_at) AS poll_hour, count(*) AS polls,
           count(*) - count(listed) AS failed_polls,
           count(*) FILTER (len(listed) = 0) AS empty_polls,
           coalesce(sum(len(listed)), 0)::BIGINT AS features
    FROM polls
    GROUP BY ALL
), seen AS (
    SELECT feed, date_trunc('hour', fetched_at) AS poll_hour, count(DISTINCT event_id) AS events
    FROM features
    GROUP BY ALL
)
SELECT asked.*, coalesce(events, 0) AS distinct_events
FROM asked LEFT JOIN seen USING (feed, poll_hour)
