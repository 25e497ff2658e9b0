SELECT event_id, updated_ms, place, ingested_at, len(json_keys(doc))::INT AS field_count
FROM messages
WHERE well_formed
