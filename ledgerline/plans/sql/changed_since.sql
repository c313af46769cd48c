WITH r AS (SELECT * FROM sale_changes WHERE last_modified > TIMESTAMP '2026-07-05 00:00:00')
SELECT r.*, coalesce((SELECT max(last_modified) FROM r), TIMESTAMP '2026-07-05 00:00:00') AS next_mark FROM r
