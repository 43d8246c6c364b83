-- include: _extracts
-- include: _feed
-- include: _clients
SELECT client_id, transaction_id, product_id, quantity, store_id, datetime_ts, file_date AS "date", "hour", account_id
FROM linked
