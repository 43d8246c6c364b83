-- include: _extracts
-- include: _feed
-- include: _clients
SELECT file_path, transaction_id, client_id, file_date AS "date",
    CASE WHEN client_id IS NULL THEN 'null_key' WHEN NOT known_client THEN 'unknown_client' ELSE 'no_account' END AS reason
FROM linked WHERE account_id IS NULL
