-- include: _extracts
-- include: _feed
WITH stores AS (
    SELECT nullif(id, '') AS id,
        CASE WHEN regexp_full_match(opening, '[+-]?[0-9]+') THEN TRY_CAST(opening AS INTEGER) END AS opening,
        CASE WHEN regexp_full_match(closing, '[+-]?[0-9]+') THEN TRY_CAST(closing AS INTEGER) END AS closing
    FROM store_text
),
store_hours AS (
    SELECT id, min(opening) AS opening, max(closing) AS closing
    FROM stores WHERE id IS NOT NULL GROUP BY id
    HAVING min(opening) < max(closing)
)
SELECT e.file_path, e.transaction_id, e.store_id, e.file_date AS "date", e."hour", s.opening, s.closing
FROM events e JOIN store_hours s ON e.store_id = s.id
WHERE e.datetime_ts IS NOT NULL AND (e."hour" < s.opening OR e."hour" >= s.closing)
