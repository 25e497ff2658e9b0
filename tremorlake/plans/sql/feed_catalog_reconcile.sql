WITH listed AS (
    SELECT event_id, max(updated_ms) AS feed_updated_ms
    FROM features
    WHERE event_id IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT event_id AS held_id, max(updated_ms) AS held_updated_ms
    FROM (SELECT event_id, updated_ms FROM reports UNION SELECT event_id, updated_ms FROM messages)
    GROUP BY ALL
)
SELECT event_id,
       CASE WHEN held_id IS NULL THEN 'missing'
            WHEN feed_updated_ms IS NULL OR feed_updated_ms <= held_updated_ms THEN 'current'
            ELSE 'outdated' END AS state,
       feed_updated_ms, held_updated_ms
FROM listed LEFT JOIN held ON held_id = event_id
