-- include: _extracts
-- include: _feed
-- include: _clients
WITH every_file_typed AS (
    SELECT d.file_path,
        CASE WHEN nullif(d."hour", '') IS NOT NULL AND NOT (regexp_full_match(d."hour", '[+-]?[0-9]+') AND TRY_CAST(d."hour" AS INTEGER) IS NOT NULL) THEN 1 ELSE 0 END
      + CASE WHEN nullif(d."minute", '') IS NOT NULL AND NOT (regexp_full_match(d."minute", '[+-]?[0-9]+') AND TRY_CAST(d."minute" AS INTEGER) IS NOT NULL) THEN 1 ELSE 0 END
      + CASE WHEN nullif(d.quantity, '') IS NOT NULL AND NOT (regexp_full_match(d.quantity, '[+-]?[0-9]+') AND TRY_CAST(d.quantity AS INTEGER) IS NOT NULL) THEN 1 ELSE 0 END AS bad_ints,
        NOT coalesce(d."date" = strftime(d.file_date, '%Y-%m-%d'), false) AS is_wrong_date,
        c.account_id IS NULL AS no_account
    FROM all_data_lines d LEFT JOIN clients c ON nullif(d.client_id, '') = c.id
),
per_file_lines AS (
    SELECT file_path, any_value(selected) AS selected, any_value(file_date) AS file_date,
        count(*) AS lines, count(*) FILTER (WHERE is_comment) AS comment_lines,
        count(*) FILTER (WHERE is_blank) AS blank_lines
    FROM classified GROUP BY file_path
),
per_file_data AS (
    SELECT file_path, count(*) AS data_rows, sum(bad_ints) AS bad_integers,
        count(*) FILTER (WHERE is_wrong_date) AS wrong_dates, count(*) FILTER (WHERE no_account) AS no_account
    FROM every_file_typed GROUP BY file_path
)
SELECT l.file_path, l.selected, l.file_date, l.lines, l.comment_lines, l.blank_lines,
    coalesce(d.data_rows, 0) AS data_rows, CAST(coalesce(d.bad_integers, 0) AS BIGINT) AS bad_integers,
    coalesce(d.wrong_dates, 0) AS wrong_dates, coalesce(d.no_account, 0) AS no_account
FROM per_file_lines l LEFT JOIN per_file_data d USING (file_path)
