client_text AS (
    SELECT p[1] AS id, p[2] AS name, p[3] AS job, p[4] AS email, p[5] AS account_id
    FROM (SELECT string_split(concat_ws(';', id, name, job, email, account_id), ';') AS p FROM client_extract_next)
),
