-- Model calls, failures and the standing call's outcome per product and section.
WITH standing AS (
    SELECT product_name, section, count(*) AS n_calls, count(*) FILTER (WHERE reply_text IS NULL) AS n_failed,
           arg_max(reply_id, (requested_at, reply_id)) AS reply_id
    FROM model_replies GROUP BY ALL
), last AS (SELECT s.*, m.reply_text, m.error_text FROM standing s JOIN model_replies m USING (reply_id))
SELECT product_name, section, n_calls, n_failed, reply_text IS NULL AS final_failed,
       CASE WHEN reply_text IS NULL THEN error_text END AS final_error
FROM last
