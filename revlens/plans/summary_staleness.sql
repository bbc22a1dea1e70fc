-- Standing model replies older than the newest review or raw file version of their product.
WITH standing AS (
    SELECT product_name, section, max(requested_at) AS requested_at FROM model_replies GROUP BY ALL
), landed AS (
    SELECT regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name, max(loaded_at) AS newest_review_at FROM reviews GROUP BY 1
), written AS (
    SELECT regexp_replace(regexp_extract(object_key, '[^/]*$'), '(?s)^(.*[^.].*)\.[^.]*$', '\1') AS product_name, max(written_at) AS newest_file_at FROM review_files GROUP BY 1
)
SELECT product_name, section, requested_at, newest_review_at, newest_file_at
FROM standing LEFT JOIN landed USING (product_name) LEFT JOIN written USING (product_name)
WHERE newest_review_at > requested_at OR newest_file_at > requested_at
