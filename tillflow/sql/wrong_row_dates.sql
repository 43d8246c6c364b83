-- include: _feed
SELECT file_path, nullif(transaction_id, '') AS transaction_id, nullif(d."date", '') AS row_date_text,
    CASE WHEN regexp_full_match(d."date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d."date", '%Y-%m-%d') AS DATE) END AS row_date,
    file_date
FROM data_lines d
WHERE file_date IS NOT NULL
  AND (row_date IS NULL OR row_date <> file_date)
