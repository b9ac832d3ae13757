SELECT 'biogrid' AS resource, CAST(ingested_at AS DATE) AS day, count(*) AS row_count FROM biogrid_interactions GROUP BY 1, 2
UNION ALL SELECT 'pathway', CAST(ingested_at AS DATE), count(*) FROM pathway_interactions GROUP BY 1, 2
UNION ALL SELECT 'jensen', CAST(ingested_at AS DATE), count(*) FROM jensen_associations GROUP BY 1, 2
