-- uses: hgnc_lookup, gene_protein_accessions
WITH g AS (
  SELECT gene_id, description AS gene_name, symbol AS gene_symbol, chromosome, map_location, type_of_gene,
         replace(synonyms, '|', ';') AS alternative_symbols,
         full_name || '|' || other_designations AS synonym,
         unnest(list_filter(string_split(dbxrefs, '|'), lambda x: starts_with(lower(x), 'ensembl'))) AS ensembl_id
  FROM gene_info
), c AS (
  SELECT gene_id, nullif(gene_name, '-') AS gene_name, nullif(gene_symbol, '-') AS gene_symbol,
         nullif(chromosome, '-') AS chromosome, nullif(map_location, '-') AS map_location,
         nullif(type_of_gene, '-') AS type_of_gene, nullif(alternative_symbols, '-') AS alternative_symbols,
         nullif(synonym, '-') AS synonym, nullif(ensembl_id, '-') AS ensembl_id
  FROM g
)
SELECT c.gene_id, c.gene_name, c.gene_symbol, c.chromosome, c.map_location, c.type_of_gene,
       c.alternative_symbols, c.synonym, c.ensembl_id, h.hgnc_id, a.protein_accession
FROM c
LEFT JOIN hgnc_lookup h ON c.gene_symbol = h.gene_symbol
LEFT JOIN gene_protein_accessions a ON c.gene_id = a.gene_id
