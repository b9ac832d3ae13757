-- uses: disgenet_tables
SELECT g.gene_id,
       CASE WHEN contains(d.disease_id, 'NA') THEN NULL ELSE d.disease_id END AS disease_id,
       n.score, n.source, n.association_type, n.pmid AS pubmed_evidence, n.sentence AS sentence_evidence
FROM disgenet_tables n
LEFT JOIN disgenet_genes g ON n.gene_nid = g.gene_nid
LEFT JOIN disgenet_diseases d ON n.disease_nid = d.disease_nid
