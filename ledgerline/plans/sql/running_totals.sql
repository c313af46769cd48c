-- include: merged
SELECT sale_date, sale_id, customer_id, total_amount,
       sum(total_amount) OVER w AS running_total,
       avg(total_amount::DOUBLE) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7day
FROM m_sales
WHERE status = 'Completed'
WINDOW w AS (ORDER BY sale_date ASC NULLS FIRST, sale_id)
