-- include: _feed
SELECT file_path, transaction_id,
    concat_ws(' ', CAST(file_date AS VARCHAR),
        coalesce(printf('%02d', "hour"), 'null') || ':' || coalesce(printf('%02d', "minute"), 'null') || ':00') AS clock_text
FROM typed
