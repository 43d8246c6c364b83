client_lines AS (
    SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(job, '') AS job,
           nullif(email, '') AS email, nullif(account_id, '') AS account_id
    FROM client_text
),
clients AS (
    SELECT id, name, job, email, account_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY name ASC NULLS FIRST, job ASC NULLS FIRST, email ASC NULLS FIRST, account_id ASC NULLS FIRST
        ) AS rn
        FROM client_lines
    ) WHERE rn = 1
),
linked AS (
    SELECT e.*, c.account_id, c.id IS NOT NULL AS known_client
    FROM events e LEFT JOIN clients c ON e.client_id = c.id
),
