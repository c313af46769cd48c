-- include: merged
-- include: enriched
WITH f AS (
    SELECT *, date_trunc('month', sale_date) AS m, date_trunc('quarter', sale_date) AS q, date_trunc('year', sale_date) AS y
    FROM enriched
),
by_category AS (
    SELECT category, sum(total_amount) AS category_revenue, count(DISTINCT product_id) AS category_products,
           sum(profit)::DOUBLE / nullif(sum(total_amount), 0)::DOUBLE AS category_margin
    FROM f GROUP BY category
),
by_state AS (
    SELECT state, sum(total_amount) AS state_revenue, count(DISTINCT customer_id) AS state_customers
    FROM f GROUP BY state
)
SELECT f.* EXCLUDE (m, q, y),
       sum(total_amount) OVER (PARTITION BY customer_id) AS customer_revenue,
       sum(total_amount) OVER (PARTITION BY product_id) AS product_revenue,
       category_revenue, state_revenue,
       sum(total_amount) OVER (PARTITION BY m) AS month_revenue,
       sum(total_amount) OVER (PARTITION BY q) AS quarter_revenue,
       sum(total_amount) OVER (PARTITION BY y) AS year_revenue,
       sum(profit) OVER (PARTITION BY customer_id) AS customer_profit,
       sum(profit) OVER (PARTITION BY country) AS country_profit,
       sum(quantity) OVER (PARTITION BY product_id) AS product_units,
       count(*) OVER (PARTITION BY customer_id) AS customer_orders,
       count(*) OVER (PARTITION BY sale_date) AS date_orders,
       category_products, state_customers,
       min(sale_date) OVER (PARTITION BY customer_id) AS customer_first_sale,
       max(sale_date) OVER (PARTITION BY customer_id) AS customer_last_sale,
       min(sale_date) OVER (PARTITION BY product_id) AS product_first_sale,
       sum(total_amount) OVER (PARTITION BY customer_id)::DOUBLE / nullif(count(total_amount) OVER (PARTITION BY customer_id), 0) AS customer_avg_order,
       sum(total_amount) OVER (PARTITION BY city)::DOUBLE / nullif(count(total_amount) OVER (PARTITION BY city), 0) AS city_avg_order,
       sum(unit_price) OVER (PARTITION BY product_id)::DOUBLE / nullif(count(unit_price) OVER (PARTITION BY product_id), 0) AS product_avg_price,
       sum(profit) OVER (PARTITION BY product_id)::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY product_id), 0)::DOUBLE AS product_margin,
       category_margin
FROM f
JOIN by_category c ON f.category IS NOT DISTINCT FROM c.category
JOIN by_state s ON f.state IS NOT DISTINCT FROM s.state
