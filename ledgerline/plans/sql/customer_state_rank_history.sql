-- include: merged
WITH monthly AS (
    SELECT c.customer_id, c.customer_name, c.state, strftime(s.sale_date, '%Y-%m') AS month,
           count(*) AS monthly_orders, sum(s.total_amount) AS monthly_spent
    FROM m_customers c JOIN m_sales s ON s.customer_id = c.customer_id
    WHERE s.status = 'Completed' AND s.sale_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY month, state ORDER BY monthly_spent DESC NULLS LAST)::INTEGER
               AS state_rank
    FROM monthly
)
SELECT month, state, customer_id, customer_name, monthly_orders, monthly_spent, state_rank,
       lag(state_rank) OVER (PARTITION BY customer_id ORDER BY month) AS previous_state_rank,
       lag(state_rank) OVER (PARTITION BY customer_id ORDER BY month) - state_rank AS rank_change
FROM ranked
