-- Standing lines of each product and section.
WITH standing AS (
    SELECT product_name, section, count(*) AS n_calls, count(*) FILTER (WHERE reply_text IS NULL) AS n_failed,
           arg_max(reply_id, (requested_at, reply_id)) AS reply_id
    FROM model_replies GROUP BY ALL
), last AS (SELECT s.*, m.reply_text, m.error_text FROM standing s JOIN model_replies m USING (reply_id))
SELECT product_name, section, reply_id, reply_text IS NULL AS failed,
       CASE WHEN reply_text IS NULL THEN ['Could not generate summary due to an API error: ' || coalesce(error_text, '')]
            ELSE string_split(regexp_replace(regexp_replace(reply_text, '\*', '', 'g'), '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g'), chr(10)) END AS lines
FROM last
