-- include: merged
SELECT *, CASE WHEN sale_date < TIMESTAMP '2025-07-01 00:00:00' THEN 'archive' ELSE 'current' END AS part
FROM m_sales
