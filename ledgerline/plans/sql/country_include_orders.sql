-- include: merged
-- include: enriched
WITH i AS (SELECT country, state, count(*)::DOUBLE / NULLIF(count(DISTINCT customer_id), 0) AS o
           FROM enriched GROUP BY 1, 2)
SELECT country, avg(o) AS orders_per_customer_by_state FROM i GROUP BY 1
