SELECT net, count(*) AS reports, count(DISTINCT event_id) AS events,
       count(DISTINCT (event_id, updated_ms)) AS versions, max(copies) AS max_copies,
       count(*) / count(DISTINCT event_id) AS copies_per_event
FROM (
    SELECT *, count(*) OVER (PARTITION BY net, event_id) AS copies
    FROM (SELECT coalesce(net, 'unknown') AS net, event_id, updated_ms FROM reports)
    WHERE event_id IS NOT NULL
)
GROUP BY net
