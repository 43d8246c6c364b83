-- include: _feed
SELECT file_path, transaction_id, file_date AS "date", "hour", "minute", datetime_ts FROM events
