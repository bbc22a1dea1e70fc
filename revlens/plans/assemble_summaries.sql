-- One summary document per reviewed product, for a run at 2025-01-02 03:04:05 UTC.
WITH klists AS (
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
),
tokens AS (
    SELECT object_key, review_seq, product_name, sentiment, unnest(list_filter(string_split(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '' AND NOT list_contains(['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'], w))) AS word
    FROM sentiments
),
counts AS (
    SELECT product_name, sentiment, word, count(*) AS word_count FROM tokens GROUP BY ALL
),
lists AS (
    SELECT product_name,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'positive') AS pos,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'negative') AS neg,
           list(word ORDER BY word_count DESC, word) FILTER (WHERE sentiment = 'neutral') AS neu
    FROM counts WHERE word_count <= 10 GROUP BY product_name
)
SELECT p.product_name, coalesce(pos, []::VARCHAR[]) AS positive_keywords,
       coalesce(neg, []::VARCHAR[]) AS negative_keywords, coalesce(neu, []::VARCHAR[]) AS neutral_keywords
FROM (SELECT DISTINCT product_name FROM sentiments) p LEFT JOIN lists USING (product_name)
), standing AS (
    SELECT product_name, section, count(*) AS n_calls, count(*) FILTER (WHERE reply_text IS NULL) AS n_failed,
           arg_max(reply_id, (requested_at, reply_id)) AS reply_id
    FROM model_replies GROUP BY ALL
), last AS (SELECT s.*, m.reply_text, m.error_text FROM standing s JOIN model_replies m USING (reply_id)), lines AS (SELECT product_name, section, CASE WHEN reply_text IS NULL THEN ['Could not generate summary due to an API error: ' || coalesce(error_text, '')]
            ELSE string_split(regexp_replace(regexp_replace(reply_text, '\*', '', 'g'), '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g'), chr(10)) END AS lines FROM last)
SELECT k.product_name, '2025-01-02T03:04:05.000000' AS last_updated_utc, positive_keywords, negative_keywords, neutral_keywords,
       CASE WHEN len(positive_keywords) > 0 THEN coalesce(p.lines, []::VARCHAR[]) ELSE []::VARCHAR[] END AS pros,
       CASE WHEN len(negative_keywords) > 0 THEN coalesce(c.lines, []::VARCHAR[]) ELSE []::VARCHAR[] END AS cons
FROM klists k
LEFT JOIN lines p ON p.product_name = k.product_name AND p.section = 'Pros'
LEFT JOIN lines c ON c.product_name = k.product_name AND c.section = 'Cons'
