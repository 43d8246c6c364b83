lines AS (
    SELECT file_path, line_no, line_text, regexp_extract(file_path, '[^/]*$', 0) AS base_name,
        p[1] AS transaction_id, p[2] AS client_id, p[3] AS "date", p[4] AS "hour",
        p[5] AS "minute", p[6] AS product_id, p[7] AS quantity, p[8] AS store_id
    FROM (
        SELECT file_path, line_no, line_text, string_split(line_text, ';') AS p
        FROM (
            SELECT file_path, line_no,
                concat_ws(';', transaction_id, client_id, "date", "hour", "minute", product_id, quantity, store_id) AS line_text
            FROM txn_feed
        )
    )
),
classified AS (
    SELECT *,
        starts_with(line_text, '#') AS is_comment,
        trim(line_text, ' ') = '' AS is_blank,
        NOT starts_with(line_text, '#') AND trim(line_text, ' ') <> '' AS is_content,
        starts_with(base_name, 'transactions_') AS selected,
        CASE WHEN regexp_full_match(base_name, 'transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{1,2})\.csv')
             THEN CAST(try_strptime(regexp_extract(base_name, 'transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1), '%Y-%m-%d') AS DATE)
        END AS file_date,
        CASE WHEN regexp_full_match(base_name, 'transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{1,2})\.csv')
             THEN CAST(regexp_extract(base_name, '_([0-9]{1,2})\.csv$', 1) AS INTEGER)
        END AS file_hour
    FROM lines
),
headers AS (
    SELECT file_path, min(line_no) AS header_line
    FROM classified WHERE is_content GROUP BY file_path
),
all_data_lines AS (
    SELECT c.* FROM classified c JOIN headers h USING (file_path)
    WHERE c.is_content AND c.line_no > h.header_line
),
data_lines AS (
    SELECT * FROM all_data_lines WHERE selected
),
typed AS (
    SELECT file_path, line_no, file_date, file_hour,
        nullif(transaction_id, '') AS transaction_id,
        nullif(client_id, '') AS client_id,
        CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS "date",
        CASE WHEN regexp_full_match("hour", '[+-]?[0-9]+') THEN TRY_CAST("hour" AS INTEGER) END AS "hour",
        CASE WHEN regexp_full_match("minute", '[+-]?[0-9]+') THEN TRY_CAST("minute" AS INTEGER) END AS "minute",
        nullif(product_id, '') AS product_id,
        CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
        nullif(store_id, '') AS store_id
    FROM data_lines
),
events AS (
    SELECT *,
        CASE WHEN file_date IS NOT NULL AND "hour" BETWEEN 0 AND 23 AND "minute" BETWEEN 0 AND 59
             THEN make_timestamp(year(file_date), month(file_date), day(file_date), "hour", "minute", 0) END AS datetime_ts
    FROM typed
),
