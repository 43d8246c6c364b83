-- include: _feed
WITH checked AS (
    SELECT file_path, line_no, nullif(transaction_id, '') AS transaction_id, list_filter([
        CASE WHEN nullif("date", '') IS NOT NULL AND NOT (regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("date", '%Y-%m-%d') IS NOT NULL) THEN 'bad_date' END,
        CASE WHEN nullif("hour", '') IS NOT NULL AND NOT (regexp_full_match("hour", '[+-]?[0-9]+') AND TRY_CAST("hour" AS INTEGER) IS NOT NULL) THEN 'bad_hour' END,
        CASE WHEN nullif("minute", '') IS NOT NULL AND NOT (regexp_full_match("minute", '[+-]?[0-9]+') AND TRY_CAST("minute" AS INTEGER) IS NOT NULL) THEN 'bad_minute' END,
        CASE WHEN nullif(quantity, '') IS NOT NULL AND NOT (regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS INTEGER) IS NOT NULL) THEN 'bad_quantity' END,
        CASE WHEN store_id IS NULL THEN 'short_line' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM data_lines
)
SELECT file_path, CAST(line_no AS INTEGER) AS line_no, transaction_id, problems FROM checked WHERE len(problems) > 0
