SELECT f[1] AS id, f[2] AS tag, f[3] AS value, f[4] AS value2
FROM (SELECT string_split(line, chr(9)) AS f FROM source_lines
      WHERE starts_with(file_name, 'ttd/target_disease_') AND line_no > 22 AND line <> '')
