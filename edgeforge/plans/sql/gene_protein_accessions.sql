WITH firsts AS (
  SELECT gene_id, protein_accession, min(line_no) AS first_line
  FROM gene_accessions
  WHERE tax_id = 9606 AND protein_accession <> '-' AND gene_id IS NOT NULL
  GROUP BY gene_id, protein_accession
)
SELECT gene_id, string_agg(protein_accession, '|' ORDER BY first_line) AS protein_accession
FROM firsts GROUP BY gene_id
