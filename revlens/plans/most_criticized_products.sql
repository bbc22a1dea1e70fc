-- Top hundred products by negative share among those with at least twenty reviews.
WITH labelled AS (
    SELECT object_key, review_seq, star_rating, review_text,
           regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(star_rating, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS INTEGER) AS rating_int
    FROM reviews
), sentiments AS (
    SELECT *, CASE WHEN rating_int > 3 THEN 'positive' WHEN rating_int = 3 THEN 'neutral' ELSE 'negative' END AS sentiment
    FROM labelled
),
mix AS (
    SELECT product_name, count(*) AS n_reviews,
           count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
           count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral,
           count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
           count(*) FILTER (WHERE rating_int IS NULL) AS n_unrated
    FROM sentiments GROUP BY product_name
)
SELECT CAST(row_number() OVER (ORDER BY n_negative / n_reviews DESC, n_reviews DESC, product_name) AS INTEGER) AS rank,
       product_name, n_reviews, n_negative, n_negative / n_reviews AS negative_share
FROM mix WHERE n_reviews >= 20 QUALIFY rank <= 100
