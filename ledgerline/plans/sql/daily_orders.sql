-- include: merged
-- include: enriched
SELECT sale_date, count(*) AS orders FROM enriched GROUP BY 1
