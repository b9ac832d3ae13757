-- uses: biogrid_human_records
WITH x AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(trim(score) AS DECIMAL(38, 12)) END AS num
  FROM biogrid_human_records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gene_id_1, gene_id_2
      ORDER BY num DESC NULLS LAST, pubmed_evidence ASC NULLS LAST, phenotypes ASC NULLS LAST,
               source ASC NULLS LAST, score ASC NULLS LAST) AS rn
  FROM x
)
SELECT gene_id_1, gene_id_2, phenotypes, pubmed_evidence, score, source FROM ranked WHERE rn = 1
