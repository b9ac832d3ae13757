WITH spec AS (
  SELECT file_name, member, line_no, line,
         CASE WHEN starts_with(file_name, 'ctd/') THEN 28 ELSE 1 END AS header_line,
         CASE WHEN starts_with(file_name, 'ctd/') THEN 30 ELSE 2 END AS data_start
  FROM source_lines
  WHERE starts_with(file_name, 'hgnc/') OR starts_with(file_name, 'string/') OR starts_with(file_name, 'ctd/')
     OR (starts_with(file_name, 'psygenet/') AND member = 'psygenet_v02.txt')
), hdr AS (
  SELECT DISTINCT file_name, member, len(string_split(line, chr(9))) AS expected_fields
  FROM spec WHERE line_no = header_line
)
SELECT s.file_name, s.member, s.line_no, h.expected_fields, len(string_split(s.line, chr(9))) AS found_fields
FROM spec s JOIN hdr h ON s.file_name = h.file_name AND s.member IS NOT DISTINCT FROM h.member
WHERE s.line_no >= s.data_start AND s.line <> '' AND len(string_split(s.line, chr(9))) <> h.expected_fields
