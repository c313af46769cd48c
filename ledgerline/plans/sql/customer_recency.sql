-- include: merged
-- include: enriched
WITH l AS (SELECT customer_id, max(sale_date) AS last_purchase FROM enriched GROUP BY 1)
SELECT customer_id, last_purchase, (DATE '2026-07-01' - last_purchase::DATE)::INTEGER AS days_since_last,
       CASE WHEN DATE '2026-07-01' - last_purchase::DATE <= 30 THEN 'Recent'
            WHEN DATE '2026-07-01' - last_purchase::DATE <= 90 THEN 'Active'
            WHEN DATE '2026-07-01' - last_purchase::DATE <= 180 THEN 'At Risk'
            ELSE 'Churned' END AS recency_band
FROM l
