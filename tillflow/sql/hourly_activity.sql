-- include: _extracts
-- include: _feed
-- include: _clients
SELECT file_date AS "date", "hour", count(*) AS transactions, count(DISTINCT account_id) AS accounts,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM linked GROUP BY file_date, "hour"
