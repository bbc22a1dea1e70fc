-- Length of every non-null review text per product.
SELECT regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name, length(review_text) AS n_chars
FROM reviews WHERE review_text IS NOT NULL
