SELECT gene_symbol, source,
       CASE WHEN channel = 'knowledge' THEN CAST(trunc(confidence) AS BIGINT)
            ELSE CAST(round_even(confidence, 0) AS BIGINT) END AS confidence,
       CASE channel WHEN 'knowledge' THEN evidence_type WHEN 'textmining' THEN 'textmining'
                    WHEN 'experiments' THEN 'experiment' END AS type,
       replace(disease_id, ':', '_') AS disease_id
FROM jensen_associations
WHERE channel IN ('knowledge', 'textmining', 'experiments')
