-- include: merged
-- include: enriched
SELECT payment_method, count(DISTINCT sale_id) AS orders,
       100.0 * count(DISTINCT sale_id) / (SELECT count(DISTINCT sale_id) FROM enriched) AS payment_share_pct,
       sum(total_amount) AS revenue
FROM enriched GROUP BY 1
