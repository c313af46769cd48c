-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT state, city FROM enriched),
s AS (SELECT state, count(DISTINCT customer_id) AS state_customers FROM enriched GROUP BY 1)
SELECT v.state, v.city, s.state_customers FROM v JOIN s ON v.state IS NOT DISTINCT FROM s.state
