-- include: merged
-- include: enriched
WITH raw AS (
    SELECT 'customers' AS entity, customer_id AS k FROM customers_a
    UNION SELECT 'customers', customer_id FROM customers_b
    UNION SELECT 'products', product_id FROM products_a
    UNION SELECT 'products', product_id FROM products_b
    UNION SELECT 'sales', sale_id FROM purchases_a
    UNION SELECT 'sales', sale_id FROM purchases_b
), t AS (
    SELECT 'customers' AS entity, customer_id AS k FROM c_clean
    UNION SELECT 'products', product_id FROM p_clean
    UNION SELECT 'sales', sale_id FROM enriched
)
SELECT entity, k AS key_value, 'missing_in_transformed' AS side FROM (SELECT * FROM raw EXCEPT SELECT * FROM t)
UNION ALL
SELECT entity, k, 'extra_in_transformed' FROM (SELECT * FROM t EXCEPT SELECT * FROM raw)
