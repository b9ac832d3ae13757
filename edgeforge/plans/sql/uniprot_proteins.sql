SELECT entry AS uniprot_id, entry_name AS uniprot_entry_name, protein_names AS protein_name, reviewed,
       CAST(length AS BIGINT) AS length, gene_names_primary AS gene_symbol, pathway
FROM uniprot_entries
