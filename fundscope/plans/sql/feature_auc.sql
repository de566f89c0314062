-- Rank AUC (average ranks for ties) of four numeric scores for approval over labelled applications.
WITH t AS (SELECT DISTINCT id, teacher_number_of_previously_posted_projects, project_is_approved FROM train_applications),
r AS (SELECT id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_sum, sum(quantity) AS quantity_sum,
             count(price) AS pc FROM resources GROUP BY id),
s AS (SELECT t.id, t.project_is_approved AS label,
             CAST(t.teacher_number_of_previously_posted_projects AS DOUBLE) AS prev,
             r.price_sum, CAST(r.quantity_sum AS DOUBLE) AS quantity_sum,
             r.price_sum / nullif(r.quantity_sum, 0) AS mean_price
      FROM t LEFT JOIN r USING (id)),
l AS (SELECT 'teacher_number_of_previously_posted_projects' AS feature, prev AS score, label FROM s
      UNION ALL SELECT 'price_sum', price_sum, label FROM s
      UNION ALL SELECT 'quantity_sum', quantity_sum, label FROM s
      UNION ALL SELECT 'mean_price', mean_price, label FROM s),
k AS (SELECT feature, score, label, rank() OVER (PARTITION BY feature ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY feature, score) AS ties FROM l WHERE score IS NOT NULL)
SELECT feature, count(*) AS n,
       CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
            ELSE (sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                 / (sum(label) * sum(1 - label)) END AS auc
FROM k GROUP BY feature
