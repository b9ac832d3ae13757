-- uses: gene_alias_table, jensen_evidence
SELECT ev.gene_symbol, ev.source, ev.confidence, ev.type, ev.disease_id, a.gene_id
FROM jensen_evidence ev LEFT JOIN gene_alias_table a ON ev.gene_symbol = a.gene_symbol
