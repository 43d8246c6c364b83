-- include: _feed
SELECT file_path, any_value(selected) AS selected, any_value(file_date) AS file_date, any_value(file_hour) AS file_hour,
    count(*) AS lines, count(*) FILTER (WHERE is_comment) AS comment_lines, count(*) FILTER (WHERE is_blank) AS blank_lines,
    CAST(min(line_no) FILTER (WHERE is_content) AS INTEGER) AS header_line,
    CAST(greatest(count(*) FILTER (WHERE is_content) - 1, 0) AS BIGINT) AS data_rows
FROM classified GROUP BY file_path
