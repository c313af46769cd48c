-- include: merged
-- include: enriched
WITH pc AS (SELECT customer_id, count(*) AS n FROM enriched GROUP BY 1),
t AS (
    SELECT sum(total_amount) AS total_revenue,
           coalesce(sum(total_amount) FILTER (WHERE status = 'Completed'), 0) AS completed_revenue,
           sum(profit) AS total_profit,
           count(*) AS total_orders,
           count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
           sum(quantity) AS units_sold,
           sum(quantity)::DOUBLE / NULLIF(count(quantity), 0) AS avg_quantity,
           coalesce(sum(quantity) FILTER (WHERE status = 'Completed'), 0) AS completed_units,
           count(DISTINCT customer_id) AS total_customers,
           count(DISTINCT product_id) AS products_sold,
           coalesce(sum(total_amount) FILTER (WHERE payment_method = 'Credit Card'), 0) AS credit_card_revenue
    FROM enriched
)
SELECT total_revenue, completed_revenue,
       total_revenue::DOUBLE / NULLIF(total_customers, 0) AS revenue_per_customer,
       total_profit,
       100 * total_profit::DOUBLE / NULLIF(total_revenue, 0)::DOUBLE AS profit_margin_pct,
       total_profit::DOUBLE / NULLIF(total_orders, 0) AS profit_per_order,
       total_orders, completed_orders,
       100.0 * completed_orders / NULLIF(total_orders, 0) AS completion_rate,
       total_revenue::DOUBLE / NULLIF(total_orders, 0) AS avg_order_value,
       completed_revenue::DOUBLE / NULLIF(completed_orders, 0) AS completed_avg_order_value,
       units_sold, avg_quantity, completed_units, total_customers,
       total_customers AS active_customers,
       total_orders::DOUBLE / NULLIF(total_customers, 0) AS orders_per_customer,
       100.0 * (SELECT count(*) FROM pc WHERE n > 1) / NULLIF(total_customers, 0) AS retention_rate,
       products_sold, credit_card_revenue
FROM t
