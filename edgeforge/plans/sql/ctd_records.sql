WITH lines AS (
  SELECT * FROM source_lines WHERE starts_with(file_name, 'ctd/genes_diseases_')
), hdr AS (
  SELECT DISTINCT file_name, member, string_split(regexp_replace(line, '^# ', ''), chr(9)) AS header
  FROM lines WHERE line_no = 28
)
SELECT string_split(l.line, chr(9)) AS fields, h.header
FROM lines l JOIN hdr h ON l.file_name = h.file_name AND l.member IS NOT DISTINCT FROM h.member
WHERE l.line_no >= 30 AND l.line <> ''
