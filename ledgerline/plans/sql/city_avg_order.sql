-- include: merged
-- include: enriched
SELECT city, count(*) AS orders, sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS avg_order
FROM enriched GROUP BY 1
