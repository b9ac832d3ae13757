WITH lines AS (
  SELECT * FROM source_lines WHERE starts_with(file_name, 'hgnc/protein_coding_genes_')
), hdr AS (
  SELECT DISTINCT file_name, member, string_split(line, chr(9)) AS header FROM lines WHERE line_no = 1
), rec AS (
  SELECT string_split(l.line, chr(9)) AS fields, h.header
  FROM lines l JOIN hdr h ON l.file_name = h.file_name AND l.member IS NOT DISTINCT FROM h.member
  WHERE l.line_no >= 2 AND l.line <> ''
)
SELECT fields[list_position(header, 'hgnc_id')] AS hgnc_id,
       fields[list_position(header, 'symbol')] AS gene_symbol
FROM rec
