-- include: merged
-- include: enriched
WITH f AS (SELECT customer_id, min(sale_date) AS first_purchase FROM enriched GROUP BY 1)
SELECT e.sale_id, e.customer_id, f.first_purchase,
       ((year(e.sale_date) - year(f.first_purchase)) * 12 + month(e.sale_date) - month(f.first_purchase))::INTEGER
           AS months_since_first_purchase
FROM enriched e JOIN f ON e.customer_id = f.customer_id
