SELECT * EXCLUDE (msg_key, sent_at, doc) FROM messages
