-- include: _feed
SELECT file_path, transaction_id, client_id, "date", "hour", "minute", product_id, quantity, store_id
FROM typed
