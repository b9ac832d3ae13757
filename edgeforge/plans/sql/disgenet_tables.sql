SELECT nid, gene_nid, disease_nid,
       CASE WHEN contains(source, 'NA') THEN NULL ELSE source END AS source,
       CASE WHEN contains(association_type, 'NA') THEN NULL ELSE association_type END AS association_type,
       CASE WHEN contains(sentence, 'NA') THEN NULL ELSE sentence END AS sentence,
       pmid, score, year
FROM disgenet_network
