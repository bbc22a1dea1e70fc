-- Ten words per product with the highest tf-idf against the catalogue.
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
pw AS (SELECT product_name, word, count(*) AS n FROM tokens GROUP BY ALL),
tot AS (SELECT product_name, sum(n) AS total FROM pw GROUP BY ALL),
dfw AS (SELECT word, count(*) AS df FROM pw GROUP BY ALL),
scored AS (
    SELECT pw.product_name, pw.word, (n / total) * ln((SELECT count(*) FROM tot) / df) AS score
    FROM pw JOIN tot USING (product_name) JOIN dfw USING (word)
)
SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY rank <= 10
