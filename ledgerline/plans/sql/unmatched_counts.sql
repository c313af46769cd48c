-- include: merged
-- include: enriched
SELECT count(*) FILTER (WHERE c.customer_name IS NULL) AS sales_missing_customer,
       count(*) FILTER (WHERE p.product_name IS NULL) AS sales_missing_product,
       count(*) FILTER (WHERE c.customer_name IS NULL OR p.product_name IS NULL) AS sales_dropped
FROM m_sales s
LEFT JOIN c_clean c ON s.customer_id = c.customer_id
LEFT JOIN p_clean p ON s.product_id = p.product_id
