WITH p AS (SELECT DISTINCT screen, ensembl_id_1, ensembl_id_2 FROM screen_pairs),
s AS (SELECT screen, count(*) AS pairs FROM p GROUP BY screen)
SELECT a.screen AS screen_a, b.screen AS screen_b, a.pairs AS pairs_a, b.pairs AS pairs_b,
       (SELECT count(*) FROM p x JOIN p y ON x.ensembl_id_1 = y.ensembl_id_1 AND x.ensembl_id_2 = y.ensembl_id_2
        WHERE x.screen = a.screen AND y.screen = b.screen) AS shared
FROM s a JOIN s b ON a.screen < b.screen
