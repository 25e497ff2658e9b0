SELECT net, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, net)::INT AS position
FROM clean
GROUP BY net
