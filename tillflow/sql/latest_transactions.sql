-- include: _feed
-- include: _latest
SELECT transaction_id, client_id, product_id, quantity, store_id, datetime_ts, file_date AS "date", "hour", file_path,
    CASE WHEN transaction_id IS NULL THEN 1 ELSE copies END AS versions
FROM latest
