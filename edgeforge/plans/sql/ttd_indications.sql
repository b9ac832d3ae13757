-- uses: ttd_disease_rows
SELECT i.id AS target_id, n.value AS target_name, i.value AS phase, i.value2 AS label
FROM ttd_disease_rows i
LEFT JOIN (SELECT id, value FROM ttd_disease_rows WHERE tag = 'TARGNAME') n ON i.id = n.id
WHERE i.tag = 'INDICATI' AND i.id IN (SELECT id FROM ttd_disease_rows WHERE tag = 'TARGETID')
