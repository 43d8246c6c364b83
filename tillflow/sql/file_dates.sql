-- include: _feed
SELECT DISTINCT file_path, file_date, file_hour FROM classified WHERE selected
