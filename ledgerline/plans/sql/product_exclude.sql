-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT category, product_id FROM enriched),
c AS (SELECT category, sum(total_amount) AS category_revenue,
             sum(quantity)::DOUBLE / NULLIF(count(quantity), 0) AS category_avg_quantity,
             sum(profit) AS category_profit
      FROM enriched GROUP BY 1)
SELECT v.category, v.product_id, c.category_revenue, c.category_avg_quantity, c.category_profit
FROM v JOIN c ON v.category IS NOT DISTINCT FROM c.category
