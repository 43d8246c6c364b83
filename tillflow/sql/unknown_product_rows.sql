-- include: _extracts
-- include: _feed
WITH known AS (SELECT DISTINCT nullif(id, '') AS id FROM product_text WHERE nullif(id, '') IS NOT NULL)
SELECT file_path, transaction_id, product_id,
    CASE WHEN product_id IS NULL THEN 'null_key' ELSE 'unknown_product' END AS reason
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.id = t.product_id)
