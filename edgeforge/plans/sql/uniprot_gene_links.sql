WITH pieces AS (
  SELECT entry AS uniprot_id,
         unnest(CASE WHEN gene_names_primary IS NULL OR gene_names_primary = '' THEN [NULL::VARCHAR]
                     ELSE list_filter(list_transform(string_split(gene_names_primary, ';'), lambda p: trim(p)), lambda p: p <> '') END)
           AS gene_symbol
  FROM uniprot_entries
)
SELECT p.uniprot_id, p.gene_symbol, g.gene_id FROM pieces p LEFT JOIN gene_info g ON p.gene_symbol = g.symbol
