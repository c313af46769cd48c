-- include: merged
-- include: enriched
SELECT * FROM c_clean
