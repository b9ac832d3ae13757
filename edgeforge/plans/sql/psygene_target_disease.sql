WITH lines AS (
  SELECT * FROM source_lines WHERE starts_with(file_name, 'psygenet/') AND member = 'psygenet_v02.txt'
), hdr AS (
  SELECT DISTINCT file_name, member, string_split(line, chr(9)) AS header FROM lines WHERE line_no = 1
), rec AS (
  SELECT string_split(l.line, chr(9)) AS fields, h.header
  FROM lines l JOIN hdr h ON l.file_name = h.file_name AND l.member = h.member
  WHERE l.line_no >= 2 AND l.line <> ''
)
SELECT TRY_CAST(fields[1] AS BIGINT) AS gene_id,
       fields[list_position(header, 'PsychiatricDisorder')] AS psychiatric_disorder,
       TRY_CAST(fields[list_position(header, 'Number_of_Abstracts')] AS BIGINT) AS evidence,
       TRY_CAST(fields[list_position(header, 'Number_of_AbstractsValidated')] AS BIGINT) AS validated_evidence,
       TRY_CAST(fields[list_position(header, 'Score')] AS DOUBLE) AS score,
       replace(fields[list_position(header, 'Disease_Id')], 'umls:', 'UMLS_') AS disease_id
FROM rec
