-- include: merged
-- include: enriched
SELECT * FROM enriched
WHERE sale_date >= TIMESTAMP '2024-07-01 00:00:00' AND status <> 'Cancelled' AND state IN ('CA', 'TX', 'NY')
