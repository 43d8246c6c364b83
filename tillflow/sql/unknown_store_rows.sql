-- include: _extracts
-- include: _feed
WITH known AS (SELECT DISTINCT nullif(id, '') AS id FROM store_text WHERE nullif(id, '') IS NOT NULL)
SELECT file_path, transaction_id, store_id,
    CASE WHEN store_id IS NULL THEN 'null_key' ELSE 'unknown_store' END AS reason
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.id = t.store_id)
