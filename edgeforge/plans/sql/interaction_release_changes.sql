WITH r AS (
  SELECT entrez_gene_a AS gene_id_1, entrez_gene_b AS gene_id_2, epoch_us(ingested_at) AS arrived,
         nullif(qualifications, '-') AS phenotypes, nullif(pubmed_id, '-') AS pubmed_evidence,
         nullif(score, '-') AS score, nullif(source_database, '-') AS source
  FROM biogrid_interactions
  WHERE organism_a = 9606 AND organism_b = 9606 AND entrez_gene_a IS NOT NULL AND entrez_gene_b IS NOT NULL
), held AS (
  SELECT 'earlier' AS release, * FROM r WHERE arrived < epoch_us(TIMESTAMP '2026-10-01')
  UNION ALL
  SELECT 'later' AS release, * FROM r WHERE arrived >= epoch_us(TIMESTAMP '2026-04-01')
), best AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(trim(score) AS DECIMAL(38, 12)) END AS num
  FROM held
  QUALIFY row_number() OVER (PARTITION BY release, gene_id_1, gene_id_2
      ORDER BY num DESC NULLS LAST, pubmed_evidence ASC NULLS LAST, phenotypes ASC NULLS LAST,
               source ASC NULLS LAST, score ASC NULLS LAST) = 1
), a AS (SELECT * FROM best WHERE release = 'earlier'), b AS (SELECT * FROM best WHERE release = 'later')
SELECT gene_id_1, gene_id_2,
       CASE WHEN a.release IS NULL THEN 'added' WHEN b.release IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.score AS score_before, b.score AS score_after
FROM a FULL JOIN b USING (gene_id_1, gene_id_2)
WHERE a.release IS NULL OR b.release IS NULL OR (a.phenotypes, a.pubmed_evidence, a.score, a.source)
      IS DISTINCT FROM (b.phenotypes, b.pubmed_evidence, b.score, b.source)
