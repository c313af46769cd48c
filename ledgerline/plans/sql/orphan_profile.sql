-- include: merged
-- include: enriched
SELECT 'customer_id' AS relation, s.customer_id AS foreign_key_value, count(*) AS orphaned_record_count,
       (SELECT count(DISTINCT customer_id) FROM m_customers) AS parent_key_count,
       (SELECT count(DISTINCT customer_id) FROM m_sales) AS child_key_count
FROM m_sales s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM m_customers)
GROUP BY 2
UNION ALL
SELECT 'product_id', s.product_id, count(*),
       (SELECT count(DISTINCT product_id) FROM m_products),
       (SELECT count(DISTINCT product_id) FROM m_sales)
FROM m_sales s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM m_products)
GROUP BY 2
