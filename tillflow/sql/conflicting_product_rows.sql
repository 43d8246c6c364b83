-- include: _extracts
WITH products AS (
    SELECT DISTINCT nullif(id, '') AS id, nullif(ean, '') AS ean, nullif(brand, '') AS brand,
        nullif(description, '') AS description
    FROM product_text
)
SELECT id, count(*) AS versions FROM products GROUP BY id HAVING count(*) > 1
