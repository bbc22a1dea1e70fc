-- Product of every harvest run from its URL.
WITH runs AS (
    SELECT run_id, bucket,
           CASE WHEN len(string_split(trim(url, '/'), '/')) >= 2 THEN string_split(trim(url, '/'), '/')[-2]
                ELSE 'unknown-product-' || strftime(timezone('UTC', started_at), '%Y%m%d%H%M%S') END AS product_name
    FROM harvest_runs
)
SELECT run_id, product_name FROM runs
