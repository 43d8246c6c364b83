-- include: _extracts
SELECT nullif(id, '') AS id, count(*) AS lines FROM client_text GROUP BY nullif(id, '') HAVING count(*) > 1
