-- Status of each product's Pros and Cons summaries.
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
    SELECT product_name, section, arg_max(reply_text IS NULL, (requested_at, reply_id)) AS failed
    FROM model_replies GROUP BY ALL
)
SELECT k.product_name,
       CASE WHEN len(positive_keywords) = 0 THEN 'not_needed' WHEN p.failed IS NULL THEN 'missing'
            WHEN p.failed THEN 'failed' ELSE 'ok' END AS pros_status,
       CASE WHEN len(negative_keywords) = 0 THEN 'not_needed' WHEN c.failed IS NULL THEN 'missing'
            WHEN c.failed THEN 'failed' ELSE 'ok' END AS cons_status
FROM klists k
LEFT JOIN standing p ON p.product_name = k.product_name AND p.section = 'Pros'
LEFT JOIN standing c ON c.product_name = k.product_name AND c.section = 'Cons'
