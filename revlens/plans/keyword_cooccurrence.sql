-- Reviews in which two of a product's top keywords occur together.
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
top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_name, sentiment ORDER BY word_count DESC, word) AS INTEGER) AS rank
    FROM counts QUALIFY rank <= 10
),
kset AS (SELECT product_name, list(DISTINCT word) AS ks FROM top GROUP BY product_name),
hits AS (
    SELECT s.product_name, list_sort(list_intersect(list_distinct(list_filter(string_split(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '' AND NOT list_contains(['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'], w))), ks)) AS h
    FROM sentiments s JOIN kset USING (product_name)
),
pairs AS (
    SELECT product_name, unnest(flatten(list_transform(range(1, len(h) + 1), lambda i:
               list_transform(h[i + 1:], lambda b: struct_pack(a := h[i], b := b))))) AS pr
    FROM hits WHERE len(h) >= 2
)
SELECT product_name, pr.a AS word_a, pr.b AS word_b, count(*) AS n_reviews FROM pairs GROUP BY ALL
