SELECT file_name, f[1] AS c_0, f[2] AS c_1, f[3] AS c_2, f[4] AS c_3
FROM (SELECT file_name, string_split(line, chr(9)) AS f FROM source_lines
      WHERE starts_with(file_name, 'ttd/') AND line_no > 22 AND line <> '')
