-- Applications per requested-cost bucket.
WITH g AS (SELECT id, CAST(sum(quantity * CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_all FROM resources GROUP BY id)
SELECT CASE WHEN price_all IS NULL OR isnan(price_all) THEN 7
            WHEN price_all < 0 THEN 0 WHEN price_all < 50 THEN 1 WHEN price_all < 100 THEN 2
            WHEN price_all < 250 THEN 3 WHEN price_all < 500 THEN 4 WHEN price_all < 1000 THEN 5
            ELSE 6 END AS price_category,
       count(*) AS n_applications
FROM g GROUP BY 1
