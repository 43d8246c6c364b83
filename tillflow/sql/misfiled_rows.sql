-- include: _feed
SELECT file_path, transaction_id, "hour" AS row_hour, file_hour
FROM typed WHERE file_hour IS NOT NULL AND "hour" IS NOT NULL AND "hour" <> file_hour
