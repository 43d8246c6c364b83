-- include: _feed
SELECT file_path, CAST(greatest(count(*) FILTER (WHERE is_content) - 1, 0) AS BIGINT) AS data_rows
FROM classified WHERE selected GROUP BY file_path
