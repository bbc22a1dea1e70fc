-- Per product characters deleted by normalisation.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
)
SELECT product_name, CAST(coalesce(sum(length(review_text)), 0) AS BIGINT) AS n_chars,
       CAST(coalesce(sum(length(regexp_replace(review_text, '[A-Za-z \t\n\x0B\f\r]', '', 'g'))), 0) AS BIGINT) AS n_deleted,
       CASE WHEN coalesce(sum(length(review_text)), 0) > 0
            THEN sum(length(regexp_replace(review_text, '[A-Za-z \t\n\x0B\f\r]', '', 'g'))) / sum(length(review_text)) END AS deleted_share
FROM labelled GROUP BY product_name
