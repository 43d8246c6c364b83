-- include: _extracts
-- include: _feed
-- include: _clients
SELECT file_date AS "date", store_id, count(*) AS transactions,
    CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS units_sold,
    CAST(coalesce(sum(CASE WHEN quantity < 0 THEN -CAST(quantity AS BIGINT) END), 0) AS BIGINT) AS units_returned,
    count(DISTINCT account_id) AS accounts
FROM linked GROUP BY file_date, store_id
