-- include: merged
SELECT * FROM m_sales
WHERE sale_date >= TIMESTAMP '2025-01-01 00:00:00' AND sale_date < TIMESTAMP '2025-04-01 00:00:00'
