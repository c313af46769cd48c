-- include: merged
SELECT * FROM m_customers WHERE customer_id IN (SELECT customer_id FROM m_sales)
