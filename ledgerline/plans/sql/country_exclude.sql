-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT category, country FROM enriched),
c AS (SELECT category, sum(profit) AS category_profit FROM enriched GROUP BY 1)
SELECT v.category, v.country, c.category_profit FROM v JOIN c ON v.category IS NOT DISTINCT FROM c.category
