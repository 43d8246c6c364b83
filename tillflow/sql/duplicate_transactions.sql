-- include: _feed
WITH per_id AS (
    SELECT transaction_id, count(*) AS copies, count(DISTINCT file_path) AS files
    FROM typed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
),
versions AS (
    SELECT transaction_id, count(*) AS versions FROM (
        SELECT DISTINCT transaction_id, client_id, "hour", "minute", product_id, quantity, store_id
        FROM typed WHERE transaction_id IS NOT NULL
    ) GROUP BY transaction_id
)
SELECT p.transaction_id, p.copies, p.files, v.versions FROM per_id p JOIN versions v USING (transaction_id)
