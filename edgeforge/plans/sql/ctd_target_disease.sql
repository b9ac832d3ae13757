-- uses: ctd_raw_rows
SELECT TRY_CAST(GeneID AS BIGINT) AS gene_id, DiseaseID AS disease_id, DirectEvidence AS evidence,
       PubMedIDs AS pubmed_evidence
FROM ctd_raw_rows WHERE DirectEvidence <> ''
