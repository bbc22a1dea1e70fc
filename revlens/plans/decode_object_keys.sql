-- Form-decoded object keys of notification records.
WITH recs AS (
    SELECT event_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY'
                THEN CAST(json_extract(body, '$.Records') AS JSON[]) END AS rs
    FROM object_events
), parsed AS (
    SELECT event_id, CAST(generate_subscripts(rs, 1) - 1 AS INTEGER) AS record_pos, unnest(rs) AS r, received_at FROM recs
), flat AS (
    SELECT event_id, record_pos,
           json_extract_string(r, '$.s3.bucket.name') AS bucket,
           json_extract_string(r, '$.s3.object.key') AS encoded_key,
           json_extract_string(r, '$.eventName') AS event_name,
           TRY_CAST(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ) AS event_time,
           received_at
    FROM parsed
)
SELECT event_id, record_pos, encoded_key, url_decode(replace(encoded_key, '+', ' ')) AS object_key FROM flat WHERE encoded_key IS NOT NULL
