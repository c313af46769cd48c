-- include: merged
WITH o AS (
    SELECT 'customer_id' AS relation, customer_id AS v FROM m_sales
    WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM m_customers)
    UNION ALL
    SELECT 'product_id', product_id FROM m_sales
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM m_products)
), rel AS (SELECT unnest(['customer_id', 'product_id']) AS relation)
SELECT rel.relation,
       (SELECT count(DISTINCT coalesce(v::VARCHAR, '<null>')) FROM o WHERE o.relation = rel.relation) AS orphan_keys,
       (SELECT count(*) FROM o WHERE o.relation = rel.relation) AS orphan_rows,
       coalesce((SELECT list(v ORDER BY v)[1:5] FROM (SELECT DISTINCT v FROM o WHERE o.relation = rel.relation AND v IS NOT NULL)), []) AS sample_keys,
       (SELECT count(*) FROM o WHERE o.relation = rel.relation) = 0 AS passed
FROM rel
