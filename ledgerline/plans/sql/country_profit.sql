-- include: merged
-- include: enriched
SELECT country, sum(profit) AS country_profit, sum(total_amount) AS country_revenue FROM enriched GROUP BY 1
