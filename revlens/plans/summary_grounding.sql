-- Words of each standing summary line, and those that the summed-up reviews hold.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
), stop AS (SELECT ['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'] AS words),
standing AS (
WITH standing AS (
    SELECT product_name, section, count(*) AS n_calls, count(*) FILTER (WHERE reply_text IS NULL) AS n_failed,
           arg_max(reply_id, (requested_at, reply_id)) AS reply_id
    FROM model_replies GROUP BY ALL
), last AS (SELECT s.*, m.reply_text, m.error_text FROM standing s JOIN model_replies m USING (reply_id))
SELECT product_name, section, reply_id, reply_text IS NULL AS failed,
       CASE WHEN reply_text IS NULL THEN ['Could not generate summary due to an API error: ' || coalesce(error_text, '')]
            ELSE string_split(regexp_replace(regexp_replace(reply_text, '\*', '', 'g'), '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]+$', '', 'g'), chr(10)) END AS lines
FROM last
), lines AS (
    SELECT product_name, section, CASE section WHEN 'Pros' THEN 'positive' WHEN 'Cons' THEN 'negative' END AS sentiment,
           unnest(lines) AS line, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no
    FROM standing WHERE NOT failed AND section IN ('Pros', 'Cons')
), line_words AS (
    SELECT DISTINCT product_name, section, sentiment, line_no,
           unnest(regexp_split_to_array(lower(regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS word
    FROM lines
), said AS (
    SELECT DISTINCT product_name, sentiment,
           unnest(regexp_split_to_array(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), '[ \t\n\x0B\f\r]+')) AS word
    FROM sentiments
), counted AS (
    SELECT l.product_name, l.section, l.line_no, count(*) AS n_words, count(s.word) AS n_found
    FROM line_words l LEFT JOIN said s USING (product_name, sentiment, word)
    WHERE l.word <> '' AND NOT list_contains((SELECT words FROM stop), l.word) GROUP BY ALL
)
SELECT l.product_name, l.section, l.line_no, l.line, coalesce(c.n_words, 0) AS n_words, coalesce(c.n_found, 0) AS n_found,
       CASE WHEN c.n_words > 0 THEN c.n_found / c.n_words END AS found_share
FROM lines l LEFT JOIN counted c USING (product_name, section, line_no)
