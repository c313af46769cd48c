-- include: merged
-- include: enriched
WITH bc AS (
    SELECT state, category,
           sum(total_amount)::DOUBLE / NULLIF(count(DISTINCT customer_id), 0) AS rpc,
           sum(unit_price)::DOUBLE / NULLIF(count(unit_price), 0) AS ap
    FROM enriched GROUP BY 1, 2
), bp AS (
    SELECT state, payment_method, sum(profit)::DOUBLE / NULLIF(count(DISTINCT customer_id), 0) AS ppc
    FROM enriched GROUP BY 1, 2
), a AS (SELECT state, avg(rpc) AS r, avg(ap) AS p FROM bc GROUP BY 1),
b AS (SELECT state, avg(ppc) AS q FROM bp GROUP BY 1)
SELECT a.state, a.r AS revenue_per_customer_by_category, b.q AS profit_per_customer_by_payment,
       a.p AS avg_price_by_category
FROM a JOIN b ON a.state IS NOT DISTINCT FROM b.state
