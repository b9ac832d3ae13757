-- uses: biogrid_human_records
SELECT interaction_id, gene_id_1, gene_id_2, score,
       count(*) OVER (PARTITION BY gene_id_1, gene_id_2 ORDER BY score
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score_rank
FROM biogrid_human_records WHERE score IS NOT NULL
