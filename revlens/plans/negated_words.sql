-- Words right after a negator, per product and sentiment.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
),
pairs AS (
    SELECT product_name, sentiment,
           unnest(list_transform(range(1, len(p)), lambda i: struct_pack(a := p[i], b := p[i + 1]))) AS pr
    FROM (SELECT product_name, sentiment, list_filter(string_split(lower(regexp_replace(review_text, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' '), lambda w: w <> '') AS p FROM sentiments)
)
SELECT product_name, sentiment, pr.b AS word, count(*) AS n FROM pairs
WHERE pr.a IN ('tidak', 'gak', 'ga', 'belum') AND NOT list_contains(['a', 'an', 'and', 'the', 'is', 'it', 'in', 'on', 'for', 'with', 'to', 'of', 'dan', 'di', 'ini', 'itu', 'yg', 'yang', 'ke', 'dari', 'dengan', 'saya', 'ga', 'gak', 'tidak', 'tapi', 'sudah', 'belum', 'juga', 'sangat', 'sekali', 'banget', 'untuk'], pr.b) GROUP BY ALL
