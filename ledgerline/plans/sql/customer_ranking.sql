-- include: merged
WITH spend AS (
    SELECT c.customer_id, c.customer_name, c.city, c.state,
           count(*) AS total_orders,
           sum(s.total_amount) AS total_spent,
           sum(s.total_amount)::DOUBLE / count(s.total_amount) AS avg_order_value
    FROM m_customers c JOIN m_sales s ON s.customer_id = c.customer_id
    WHERE s.status = 'Completed'
    GROUP BY ALL
)
SELECT *,
       rank() OVER (ORDER BY total_spent DESC NULLS LAST)::INTEGER AS customer_rank,
       row_number() OVER (PARTITION BY state ORDER BY total_spent DESC NULLS LAST, customer_id)::INTEGER
           AS state_rank
FROM spend
