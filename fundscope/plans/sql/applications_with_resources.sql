-- Distinct applications of both tables with the resource rollup attached (left join on id).
WITH apps AS (
  SELECT DISTINCT id, 'train' AS split, school_state, project_grade_category, project_is_approved FROM train_applications
  UNION ALL
  SELECT id, 'test', school_state, project_grade_category, CAST(NULL AS INTEGER) FROM test_applications),
r AS (
  SELECT id, count(price) AS price_count,
         CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_sum,
         sum(quantity) AS quantity_sum
  FROM resources GROUP BY id)
SELECT a.id, a.split, a.school_state, a.project_grade_category, a.project_is_approved,
       r.price_count, r.price_sum, r.price_sum / nullif(r.price_count, 0) AS price_mean,
       r.quantity_sum, r.price_sum / nullif(r.quantity_sum, 0) AS mean_price
FROM apps a LEFT JOIN r USING (id)
