-- include: merged
SELECT c.customer_id, c.customer_name, count(s.sale_id) AS sales_count, sum(s.total_amount) AS total_spent
FROM m_customers c LEFT JOIN m_sales s ON s.customer_id = c.customer_id
GROUP BY ALL
