-- uses: entrez_genes
SELECT gene_id, min(gene_symbol) AS gene_symbol, min(gene_name) AS gene_name, min(chromosome) AS chromosome,
       min(type_of_gene) AS type_of_gene,
       list_sort(list_distinct(list(string_split(ensembl_id, ':')[-1]))) AS ensembl_ids,
       coalesce(list_sort(list_distinct(list(hgnc_id) FILTER (WHERE hgnc_id IS NOT NULL))), []) AS hgnc_ids
FROM entrez_genes GROUP BY gene_id
