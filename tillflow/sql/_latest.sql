latest AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies, row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY file_date DESC NULLS LAST, file_hour DESC NULLS LAST, file_path DESC, line_no DESC
        ) AS rn
        FROM events
    ) WHERE rn = 1 OR transaction_id IS NULL
),
