-- Raw files that arrivals ask to refresh and the version a refresh would read.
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
), routed AS (
    SELECT event_id, record_pos,
           CASE WHEN bucket IS NULL OR encoded_key IS NULL THEN 'malformed'
                WHEN starts_with(url_decode(replace(encoded_key, '+', ' ')), 'raw-reviews/') THEN 'accepted' ELSE 'skipped' END AS outcome,
           CASE WHEN bucket IS NOT NULL AND encoded_key IS NOT NULL THEN bucket END AS bucket,
           CASE WHEN bucket IS NOT NULL AND encoded_key IS NOT NULL THEN url_decode(replace(encoded_key, '+', ' ')) END AS object_key,
           event_time
    FROM flat
    UNION ALL
    SELECT event_id, NULL, 'malformed', NULL, NULL, NULL FROM recs WHERE rs IS NULL OR len(rs) = 0
), routes AS (
    SELECT event_id, record_pos, outcome, bucket, object_key,
           CASE WHEN outcome = 'accepted' THEN 's3://' || bucket || '/' || object_key END AS input_uri,
           CASE WHEN outcome = 'accepted' THEN regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') END AS product_name,
           event_time
    FROM routed
), latest AS (
    SELECT bucket, object_key, arg_max(file_id, (written_at, file_id)) AS file_id, max(written_at) AS written_at
    FROM review_files GROUP BY ALL
), asked AS (
    SELECT bucket, object_key, count(*) AS n_arrivals, max(event_time) AS last_event_time
    FROM routes WHERE outcome = 'accepted' GROUP BY ALL
)
SELECT a.bucket, a.object_key, regexp_replace(regexp_extract(a.object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name, n_arrivals, last_event_time,
       l.file_id AS current_file_id, l.written_at AS current_written_at
FROM asked a LEFT JOIN latest l ON a.bucket = l.bucket AND a.object_key = l.object_key
