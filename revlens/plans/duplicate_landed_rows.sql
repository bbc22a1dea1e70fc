-- Review rows that landed more than once, per product.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
), copies AS (
    SELECT product_name, object_key, review_seq, star_rating, review_text, count(*) AS copies FROM labelled GROUP BY ALL
)
SELECT product_name, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows,
       count(*) FILTER (WHERE copies > 1) AS n_repeated_rows, CAST(sum(copies - 1) AS BIGINT) AS n_extra_rows
FROM copies GROUP BY product_name
