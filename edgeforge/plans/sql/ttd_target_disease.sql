-- uses: ttd_disease_rows, ttd_target_proteins
WITH t AS (SELECT id FROM ttd_disease_rows WHERE tag = 'TARGETID'),
n AS (SELECT id, value AS gene_name FROM ttd_disease_rows WHERE tag = 'TARGNAME'),
ph AS (SELECT id, value AS phase_evidence FROM ttd_disease_rows WHERE tag = 'INDICATI'),
lb AS (SELECT id, value2 AS label FROM ttd_disease_rows WHERE tag = 'INDICATI'),
j AS (
  SELECT t.id, n.gene_name, ph.phase_evidence, lb.label
  FROM t LEFT JOIN n ON t.id = n.id JOIN ph ON t.id = ph.id JOIN lb ON t.id = lb.id
), parsed AS (
  SELECT id, gene_name, phase_evidence,
         regexp_replace(replace(string_split(label, 'ICD-11:')[1], '[', ''), '\s+$', '') AS disease_name,
         list_transform(string_split(regexp_replace(replace(string_split(label, 'ICD-11:')[-1], ']', ''), '^\s+', ''), '-'),
                        lambda c: 'ICD11_' || c) AS ids
  FROM j
), e AS (SELECT id, gene_name, phase_evidence, disease_name, unnest(ids) AS disease_id FROM parsed)
SELECT p.protein_id, e.gene_name, e.disease_id, e.disease_name, e.phase_evidence
FROM e LEFT JOIN ttd_target_proteins p ON e.id = p.target_id
