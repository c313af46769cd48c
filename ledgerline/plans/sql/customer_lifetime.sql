-- include: merged
-- include: enriched
SELECT customer_id, sum(total_amount) AS lifetime_revenue, count(*) AS order_count,
       count(DISTINCT sale_id) AS distinct_orders, min(sale_date) AS first_purchase,
       max(sale_date) AS last_purchase, sum(profit) AS lifetime_profit,
       sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS avg_order
FROM enriched GROUP BY 1
