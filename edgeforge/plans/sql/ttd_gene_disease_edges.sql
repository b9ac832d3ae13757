-- uses: ttd_target_disease_corrected
WITH rows AS (
  SELECT trim(protein_id) AS protein_id, disease_id, disease_name, phase_evidence,
         row_number() OVER () AS rid FROM ttd_target_disease_corrected
), ent AS (
  SELECT entry, unnest(list_filter(list_transform(string_split(gene_names_primary, ';'), lambda p: trim(p)), lambda p: p <> '')) AS sym
  FROM uniprot_entries
), m AS (
  SELECT r.rid, r.protein_id, g.gene_id, r.disease_id, r.disease_name, r.phase_evidence
  FROM rows r JOIN ent e ON r.protein_id = e.entry JOIN gene_info g ON e.sym = g.symbol
)
SELECT protein_id, gene_id, disease_id, disease_name, phase_evidence FROM m
UNION ALL
SELECT protein_id, NULL, disease_id, disease_name, phase_evidence FROM rows WHERE rid NOT IN (SELECT rid FROM m)
