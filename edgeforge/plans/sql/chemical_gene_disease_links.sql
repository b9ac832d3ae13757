-- uses: ctd_raw_rows
WITH r AS (
  SELECT TRY_CAST(GeneID AS BIGINT) AS gene_id, DiseaseID AS disease_id, nullif(InferenceChemicalName, '') AS chemical,
         TRY_CAST(InferenceScore AS DOUBLE) AS score, coalesce(DirectEvidence, '') <> '' AS direct
  FROM ctd_raw_rows
)
SELECT gene_id, disease_id, list_sort(list(DISTINCT chemical) FILTER (WHERE chemical IS NOT NULL)) AS chemicals,
       count(DISTINCT chemical) AS n_chemicals, max(score) FILTER (WHERE chemical IS NOT NULL) AS best_score,
       bool_or(direct) AS has_direct_evidence
FROM r GROUP BY gene_id, disease_id HAVING count(chemical) > 0
