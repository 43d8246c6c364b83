-- include: _extracts
-- include: _feed
-- include: _latest
WITH brands AS (
    SELECT id, min(nullif(brand, '')) AS brand FROM product_text WHERE id <> '' GROUP BY id
),
types AS (
    SELECT id, min(CASE WHEN regexp_full_match("type", '[+-]?[0-9]+') THEN TRY_CAST("type" AS INTEGER) END) AS store_type
    FROM store_text WHERE id <> '' GROUP BY id
)
SELECT l.file_date AS "date", b.brand, t.store_type, count(*) AS ticket_lines,
    CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units, count(DISTINCT l.product_id) AS products
FROM latest l LEFT JOIN brands b ON l.product_id = b.id LEFT JOIN types t ON l.store_id = t.id
GROUP BY ALL
