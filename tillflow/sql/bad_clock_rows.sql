-- include: _feed
SELECT file_path, transaction_id, "hour", "minute",
    CASE WHEN "hour" IS NULL THEN 'hour_missing'
         WHEN "minute" IS NULL THEN 'minute_missing'
         WHEN "hour" NOT BETWEEN 0 AND 23 THEN 'hour_out_of_range'
         ELSE 'minute_out_of_range' END AS reason
FROM events WHERE file_date IS NOT NULL AND datetime_ts IS NULL
