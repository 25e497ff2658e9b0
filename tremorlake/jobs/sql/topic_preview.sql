SELECT partition_no, offset_no, decode(msg_key) AS event_id, sent_at,
       try_cast(doc ->> '$.mag' AS DOUBLE) AS magnitude, place,
       try_cast(doc ->> '$.depth_km' AS DOUBLE) AS depth_km
FROM messages
