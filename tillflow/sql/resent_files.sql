-- include: _feed
WITH files AS (SELECT DISTINCT file_path, file_date, file_hour FROM classified WHERE selected)
SELECT file_date, file_hour, count(*) AS files, list_sort(list(file_path)) AS paths
FROM files WHERE file_date IS NOT NULL AND file_hour IS NOT NULL
GROUP BY file_date, file_hour HAVING count(*) > 1
