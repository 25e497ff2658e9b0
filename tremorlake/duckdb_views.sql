-- The archive, with its two time texts as timestamps where they are readable.
reports AS (
    SELECT *,
           CASE WHEN time_iso ~ '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
                THEN try_cast(time_iso AS TIMESTAMP) END AS event_ts,
           CASE WHEN ingested_at ~ '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
                THEN try_cast(ingested_at AS TIMESTAMP) END AS ingested_ts
    FROM quake_reports
),
-- Fully measured earthquakes, classified.
valid AS (
    SELECT * REPLACE (coalesce(net, 'unknown') AS net),
           coalesce(tsunami, 0) AS tsunami_flag,
           CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate'
                ELSE 'deep' END AS depth_band,
           CASE WHEN mag < 2.5 THEN 'micro' WHEN mag < 4 THEN 'minor' WHEN mag < 5 THEN 'light'
                WHEN mag < 6 THEN 'moderate' WHEN mag < 7 THEN 'strong'
                ELSE 'major' END AS mag_class
    FROM reports
    WHERE event_type = 'earthquake' AND mag + latitude + longitude + depth_km IS NOT NULL
),
clean AS (
    SELECT * REPLACE (coalesce(gap, 180) AS gap, coalesce(rms, 0) AS rms, coalesce(nst, 0) AS nst)
    FROM valid
),
model_rows AS (
    SELECT * REPLACE (coalesce(gap, 180) AS gap, coalesce(rms, 0.5) AS rms,
                      coalesce(nst, 5) AS nst, coalesce(sig, 0) AS sig)
    FROM valid
),
current_reports AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
    FROM quake_reports
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated_ms DESC NULLS LAST, report_id DESC) = 1
),
current_quakes AS (
    SELECT * FROM valid WHERE report_id IN (SELECT report_id FROM current_reports)
),
-- The clean events that the events table accepts.
table_rows AS (
    SELECT *, coalesce(event_ts::DATE, DATE '2024-03-17') AS event_date
    FROM clean
    WHERE event_id IS NOT NULL AND (event_ts IS NOT NULL OR coalesce(time_iso, '') = '')
),
-- Clean events with their nearest anchor.
zoned AS (
    SELECT e.*, (
        SELECT zone_id FROM zone_anchors z
        ORDER BY (e.latitude - z.latitude) ** 2 + (e.longitude - z.longitude) ** 2
                 + (e.depth_km - z.depth_km) ** 2 + (e.mag - z.mag) ** 2, zone_id
        LIMIT 1) AS zone_id
    FROM clean e
),
-- The alert levels, each from its least magnitude up to the next level's.
levels (alert_level, from_mag, below_mag) AS (
    VALUES ('green', 4, 5), ('yellow', 5, 6), ('orange', 6, 7), ('red', 7, 'inf'::DOUBLE)
),
-- Every topic record with its fields. Numbers are cast from their JSON text, so quoted ones fail.
messages AS (
    SELECT partition_no, offset_no, msg_key, make_timestamp(epoch_us(sent_at)) AS sent_at, doc,
           doc IS NOT NULL AS well_formed,
           doc ->> '$.event_id' AS event_id,
           try_cast((doc -> '$.mag')::VARCHAR AS DOUBLE) AS mag,
           doc ->> '$.place' AS place,
           try_cast(regexp_extract(doc -> '$.time_ms', '^-?\d+$') AS BIGINT) AS time_ms,
           doc ->> '$.time_iso' AS time_iso,
           try_cast(regexp_extract(doc -> '$.updated_ms', '^-?\d+$') AS BIGINT) AS updated_ms,
           try_cast((doc -> '$.longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((doc -> '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> '$.depth_km')::VARCHAR AS DOUBLE) AS depth_km,
           try_cast((doc -> '$.gap')::VARCHAR AS DOUBLE) AS gap,
           try_cast((doc -> '$.rms')::VARCHAR AS DOUBLE) AS rms,
           try_cast(regexp_extract(doc -> '$.nst', '^-?\d+$') AS INT) AS nst,
           try_cast((doc -> '$.dmin')::VARCHAR AS DOUBLE) AS dmin,
           try_cast(regexp_extract(doc -> '$.sig', '^-?\d+$') AS INT) AS sig,
           doc ->> '$.net' AS net,
           doc ->> '$.mag_type' AS mag_type,
           doc ->> '$.event_type' AS event_type,
           doc ->> '$.alert' AS alert,
           try_cast(regexp_extract(doc -> '$.tsunami', '^-?\d+$') AS INT) AS tsunami,
           try_cast(regexp_extract(doc -> '$.felt', '^-?\d+$') AS INT) AS felt,
           doc ->> '$.status' AS status,
           doc ->> '$.ingested_at' AS ingested_at
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
        FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS parsed FROM event_messages)
    )
),
live_quakes AS (
    SELECT *,
           CASE WHEN time_iso ~ '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$'
                THEN try_cast(time_iso AS TIMESTAMP) END AS event_ts,
           CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate'
                ELSE 'deep' END AS depth_band
    FROM messages
    WHERE event_type = 'earthquake' AND mag IS NOT NULL
),
-- Each live earthquake once for each of its two windows that has closed.
closed_window_rows AS (
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end
    FROM (
        SELECT *,
               time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
        FROM live_quakes
    )
    WHERE window_end <= (SELECT max(event_ts) - INTERVAL 15 MINUTE FROM live_quakes)
),
-- Every poll with the list of its features, which is null if the poll failed.
polls AS (
    SELECT poll_id, run_id, feed, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           CASE WHEN json_type(doc, '$.features') = 'ARRAY'
                THEN json_extract(doc, '$.features[*]') END AS listed
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM feed_polls)
),
features AS (
    SELECT poll_id, run_id, feed, fetched_at, feature_no::INT AS feature_no,
           feature ->> '$.id' AS event_id,
           try_cast((p -> '$.mag')::VARCHAR AS DOUBLE) AS mag,
           p ->> '$.place' AS place,
           try_cast(regexp_extract(p -> '$.time', '^-?\d+$') AS BIGINT) AS time_ms,
           try_cast(regexp_extract(p -> '$.updated', '^-?\d+$') AS BIGINT) AS updated_ms,
           try_cast((xyz -> '$[0]')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((xyz -> '$[1]')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((xyz -> '$[2]')::VARCHAR AS DOUBLE) AS depth_km,
           try_cast((p -> '$.gap')::VARCHAR AS DOUBLE) AS gap,
           try_cast((p -> '$.rms')::VARCHAR AS DOUBLE) AS rms,
           try_cast(regexp_extract(p -> '$.nst', '^-?\d+$') AS INT) AS nst,
           try_cast((p -> '$.dmin')::VARCHAR AS DOUBLE) AS dmin,
           try_cast(regexp_extract(p -> '$.sig', '^-?\d+$') AS INT) AS sig,
           p ->> '$.net' AS net,
           p ->> '$.magType' AS mag_type,
           p ->> '$.type' AS event_type,
           p ->> '$.alert' AS alert,
           try_cast(regexp_extract(p -> '$.tsunami', '^-?\d+$') AS INT) AS tsunami,
           try_cast(regexp_extract(p -> '$.felt', '^-?\d+$') AS INT) AS felt,
           p ->> '$.status' AS status
    FROM (
        SELECT *, feature -> '$.properties' AS p, feature -> '$.geometry.coordinates' AS xyz
        FROM (
            SELECT * EXCLUDE (listed), unnest(listed) AS feature,
                   generate_subscripts(listed, 1) AS feature_no
            FROM polls
        )
    )
),
-- What the event pollers send.
published AS (
    SELECT *, epoch_ms(nullif(time_ms, 0)) AS event_ts
    FROM features
    WHERE feed IN ('all_month', 'all_hour') AND event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, event_id ORDER BY fetched_at, poll_id, feature_no) = 1
),
waveform_records AS (
    SELECT *
    FROM waveform_readings
    WHERE event_id IS NOT NULL AND station_id IS NOT NULL AND timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, station_id, timestamp_ms
        ORDER BY received_at DESC, reading_id DESC) = 1
),
newest_scores AS (
    SELECT *, predicted_mag - actual_mag AS miss,
           CASE WHEN depth_km < 70 THEN 'shallow' WHEN depth_km < 300 THEN 'intermediate'
                WHEN depth_km >= 300 THEN 'deep' END AS depth_band
    FROM scoring_log
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY predicted_at DESC, score_id DESC) = 1
)
