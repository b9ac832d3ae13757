WITH p AS (SELECT gene_id, unnest(string_split(dbxrefs, '|')) AS piece FROM gene_info WHERE dbxrefs <> '-')
SELECT gene_id,
       CASE WHEN strpos(piece, ':') > 0 THEN substr(piece, 1, strpos(piece, ':') - 1) END AS namespace,
       CASE WHEN strpos(piece, ':') > 0 THEN substr(piece, strpos(piece, ':') + 1) ELSE piece END AS xref_id
FROM p
