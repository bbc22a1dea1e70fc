-- Storage locations of each run's raw review file and summary.
WITH runs AS (
    SELECT run_id, bucket,
           CASE WHEN len(string_split(trim(url, '/'), '/')) >= 2 THEN string_split(trim(url, '/'), '/')[-2]
                ELSE 'unknown-product-' || strftime(timezone('UTC', started_at), '%Y%m%d%H%M%S') END AS product_name
    FROM harvest_runs
)
SELECT run_id, bucket, product_name, 'raw-reviews/' || product_name || '.json' AS raw_key,
       'summaries/' || product_name || '.json' AS summary_key,
       's3://' || bucket || '/raw-reviews/' || product_name || '.json' AS raw_uri,
       split_part('s3://' || bucket || '/raw-reviews/' || product_name || '.json', '/', 3) AS bucket_of_uri
FROM runs
