-- include: merged
WITH monthly AS (
    SELECT strftime(sale_date, '%Y-%m') AS sale_month,
           sum(total_amount) AS monthly_revenue,
           count(*) AS transaction_count,
           sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value
    FROM m_sales
    WHERE status = 'Completed' AND sale_date IS NOT NULL
    GROUP BY 1
), lagged AS (
    SELECT *, lag(monthly_revenue) OVER (ORDER BY sale_month) AS prev_month_revenue FROM monthly
)
SELECT sale_month, monthly_revenue, transaction_count, avg_order_value, prev_month_revenue,
       CASE WHEN ((prev_month_revenue) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((monthly_revenue - prev_month_revenue) * 100)::HUGEINT) * sign(((prev_month_revenue) * 100)::HUGEINT) * ((2 * abs(((monthly_revenue - prev_month_revenue) * 100)::HUGEINT) * 10000 + abs(((prev_month_revenue) * 100)::HUGEINT)) // (2 * abs(((prev_month_revenue) * 100)::HUGEINT))))::DOUBLE / 100 END
           AS revenue_growth_pct
FROM lagged
ORDER BY sale_month
