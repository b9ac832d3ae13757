SELECT f[1] AS target_id, unnest(string_split(f[3], ';')) AS protein_id
FROM (SELECT string_split(line, chr(9)) AS f FROM source_lines
      WHERE starts_with(file_name, 'ttd/target_uniprot_') AND line_no > 22 AND line <> '')
WHERE f[2] = 'UNIPROID'
