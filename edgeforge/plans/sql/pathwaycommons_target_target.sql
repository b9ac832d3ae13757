-- uses: entrez_genes
SELECT e1.gene_id AS gene_id_1, e2.gene_id AS gene_id_2, p.interaction_type AS association_type,
       p.interaction_data_source AS source, nullif(p.interaction_pubmed_id, '') AS pubmed_evidence
FROM pathway_interactions p
JOIN entrez_genes e1 ON p.participant_a = e1.gene_symbol
JOIN entrez_genes e2 ON p.participant_b = e2.gene_symbol
