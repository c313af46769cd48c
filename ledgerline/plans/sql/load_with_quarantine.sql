WITH sales AS (
    SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount, payment_method, status,
           1 AS first_delivery
    FROM purchases_a
    UNION ALL
    SELECT DISTINCT *, 2 FROM purchases_b WHERE sale_id NOT IN (SELECT sale_id FROM purchases_a)
),
c AS (SELECT customer_id, min(n) AS customer_in FROM (SELECT customer_id, 1 AS n FROM customers_a UNION ALL SELECT customer_id, 2 FROM customers_b) GROUP BY ALL),
p AS (SELECT product_id, min(n) AS product_in FROM (SELECT product_id, 1 AS n FROM products_a UNION ALL SELECT product_id, 2 FROM products_b) GROUP BY ALL)
SELECT sales.*,
       CASE WHEN customer_in IS NOT NULL AND product_in IS NOT NULL THEN greatest(first_delivery, customer_in, product_in) END AS loaded_in,
       CASE WHEN customer_in IS NULL AND product_in IS NULL THEN 'both'
            WHEN customer_in IS NULL THEN 'customer' WHEN product_in IS NULL THEN 'product' END AS missing
FROM sales LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id)
