-- Ten folds per class: ids in ascending order dealt in contiguous blocks, first (n mod 10) folds one larger.
WITH t AS (SELECT DISTINCT id, project_is_approved FROM train_applications),
r AS (SELECT id, project_is_approved,
             row_number() OVER (PARTITION BY project_is_approved ORDER BY id) - 1 AS rk,
             count(*) OVER (PARTITION BY project_is_approved) AS n FROM t)
SELECT id, project_is_approved,
       CAST(CASE WHEN rk < (n // 10 + 1) * (n % 10) THEN rk // (n // 10 + 1)
                 ELSE n % 10 + (rk - (n // 10 + 1) * (n % 10)) // (n // 10) END AS INTEGER) AS fold
FROM r
