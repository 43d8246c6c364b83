-- include: _next_clients
-- include: _feed
-- include: _clients
-- include: _latest
WITH sales AS (
    SELECT l.*, c.account_id FROM latest l JOIN clients c ON l.client_id = c.id WHERE c.account_id IS NOT NULL
),
ranked AS (
    SELECT account_id, store_id, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, store_id) AS rn
    FROM sales WHERE store_id IS NOT NULL GROUP BY account_id, store_id
),
totals AS (
    SELECT account_id, count(*) AS ticket_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        count(DISTINCT CASE WHEN store_id IS NOT NULL AND datetime_ts IS NOT NULL
                            THEN concat(store_id, '|', CAST(datetime_ts AS VARCHAR)) END) AS visits,
        count(DISTINCT store_id) AS stores, min(datetime_ts) AS first_ts, max(datetime_ts) AS last_ts
    FROM sales GROUP BY account_id
)
SELECT t.*, r.store_id AS main_store FROM totals t LEFT JOIN ranked r ON r.account_id = t.account_id AND r.rn = 1
