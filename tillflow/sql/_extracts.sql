client_text AS (
    SELECT p[1] AS id, p[2] AS name, p[3] AS job, p[4] AS email, p[5] AS account_id
    FROM (SELECT string_split(concat_ws(';', id, name, job, email, account_id), ';') AS p FROM client_extract)
),
product_text AS (
    SELECT p[1] AS id, p[2] AS ean, p[3] AS brand, p[4] AS description
    FROM (SELECT string_split(concat_ws(';', id, ean, brand, description), ';') AS p FROM product_extract)
),
store_text AS (
    SELECT p[1] AS id, p[2] AS latlng, p[3] AS opening, p[4] AS closing, p[5] AS "type"
    FROM (SELECT string_split(concat_ws(';', id, latlng, opening, closing, "type"), ';') AS p FROM store_extract)
),
