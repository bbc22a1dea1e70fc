-- Per product text counts, lengths and surviving tokens.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
)
SELECT product_name, count(*) AS n_reviews, count(*) FILTER (WHERE review_text IS NULL) AS n_null_text,
       count(*) FILTER (WHERE regexp_matches(review_text, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x1C-\x1F]*$')) AS n_blank_text,
       avg(length(review_text)) AS avg_chars, CAST(max(length(review_text)) AS INTEGER) AS max_chars,
       CAST(coalesce(sum(len(list_filter(string_split(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '' AND NOT list_contains(['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'], w)))), 0) AS BIGINT) AS n_tokens
FROM sentiments GROUP BY product_name
