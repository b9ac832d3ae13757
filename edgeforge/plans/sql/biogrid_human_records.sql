SELECT interaction_id, entrez_gene_a AS gene_id_1, entrez_gene_b AS gene_id_2,
       nullif(qualifications, '-') AS phenotypes, nullif(pubmed_id, '-') AS pubmed_evidence,
       nullif(score, '-') AS score, nullif(source_database, '-') AS source
FROM biogrid_interactions
WHERE organism_a = 9606 AND organism_b = 9606 AND entrez_gene_a IS NOT NULL AND entrez_gene_b IS NOT NULL
