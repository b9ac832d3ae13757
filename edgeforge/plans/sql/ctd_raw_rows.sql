-- uses: ctd_records
SELECT fields[list_position(header, 'GeneSymbol')] AS GeneSymbol, fields[list_position(header, 'GeneID')] AS GeneID,
       fields[list_position(header, 'DiseaseName')] AS DiseaseName, fields[list_position(header, 'DiseaseID')] AS DiseaseID,
       fields[list_position(header, 'DirectEvidence')] AS DirectEvidence,
       fields[list_position(header, 'InferenceChemicalName')] AS InferenceChemicalName,
       fields[list_position(header, 'InferenceScore')] AS InferenceScore, fields[list_position(header, 'OmimIDs')] AS OmimIDs,
       fields[list_position(header, 'PubMedIDs')] AS PubMedIDs
FROM ctd_records
