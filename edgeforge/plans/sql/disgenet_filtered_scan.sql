SELECT gene_nid, disease_nid, score, source FROM disgenet_network
WHERE (score >= 0.5 AND source = 'CURATED') OR association_type = 'CausalMutation'
