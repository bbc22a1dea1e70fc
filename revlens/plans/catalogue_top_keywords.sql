-- Twenty most frequent words per sentiment across the catalogue.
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
)
SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count, n_products
FROM (SELECT sentiment, word, CAST(sum(word_count) AS BIGINT) AS word_count, count(*) AS n_products FROM counts GROUP BY ALL)
QUALIFY rank <= 20
