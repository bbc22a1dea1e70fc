-- Raw rating values other than a plain 1 to 5.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
)
SELECT star_rating, count(*) AS n_rows, any_value(rating_int) AS rating_int, any_value(sentiment) AS sentiment
FROM sentiments WHERE star_rating IS NULL OR star_rating NOT IN ('1', '2', '3', '4', '5') GROUP BY star_rating
