-- include: merged
SELECT strftime(sale_date, '%Y-%m') AS month, customer_id, product_id,
       sum(total_amount) AS monthly_revenue, count(*) AS order_count
FROM m_sales GROUP BY ALL
