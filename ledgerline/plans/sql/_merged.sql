m_customers AS (
    SELECT * FROM customers_a
    UNION ALL
    SELECT DISTINCT * FROM customers_b
    WHERE customer_id NOT IN (SELECT customer_id FROM customers_a)
),
m_products AS (
    SELECT * FROM products_a
    UNION ALL
    SELECT DISTINCT * FROM products_b
    WHERE product_id NOT IN (SELECT product_id FROM products_a)
),
m_sales AS (
    SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount,
           payment_method, status
    FROM purchases_a
    UNION ALL
    SELECT DISTINCT * FROM purchases_b
    WHERE sale_id NOT IN (SELECT sale_id FROM purchases_a)
)
