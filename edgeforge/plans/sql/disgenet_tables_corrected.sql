SELECT nid, gene_nid, disease_nid, nullif(source, 'NA') AS source,
       nullif(association_type, 'NA') AS association_type, nullif(sentence, 'NA') AS sentence,
       pmid, score, year
FROM disgenet_network
