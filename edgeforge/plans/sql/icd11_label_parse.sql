-- uses: ttd_disease_rows
WITH labels AS (
  SELECT DISTINCT value2 AS label FROM ttd_disease_rows WHERE tag = 'INDICATI' AND value2 IS NOT NULL
), parsed AS (
  SELECT label,
         regexp_replace(replace(string_split(label, 'ICD-11:')[1], '[', ''), '\s+$', '') AS disease_name,
         list_transform(string_split(regexp_replace(replace(string_split(label, 'ICD-11:')[-1], ']', ''), '^\s+', ''), '-'),
                        lambda c: 'ICD11_' || c) AS ids
  FROM labels
)
SELECT DISTINCT label, disease_name, unnest(ids) AS disease_id FROM parsed
