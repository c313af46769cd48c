-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT category, sale_date FROM enriched),
c AS (SELECT category, sum(total_amount) AS category_revenue FROM enriched GROUP BY 1)
SELECT v.category, v.sale_date, c.category_revenue
FROM v JOIN c ON v.category IS NOT DISTINCT FROM c.category
