-- Min-max scaled numeric columns of the wide resource rollup (long form).
WITH g AS (
  SELECT id, count(description) AS items, sum(quantity) AS quantity,
         CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price,
         CAST(sum(quantity * CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_all,
         count(price) AS n_price, count(quantity * price) AS n_line,
         coalesce(min(quantity), 0) AS min_quantity, coalesce(max(quantity), 0) AS max_quantity,
         coalesce(avg(quantity), 0) AS mean_quantity, coalesce(min(price), 0) AS min_price, coalesce(max(price), 0) AS max_price,
         coalesce(min(quantity * price), 0) AS min_price_all, coalesce(max(quantity * price), 0) AS max_price_all
  FROM resources GROUP BY id),
w AS (
  SELECT id, CAST(items AS DOUBLE) items, CAST(quantity AS DOUBLE) quantity, price, price_all,
         price_all / nullif(quantity, 0) AS avg_price, CAST(min_quantity AS DOUBLE) min_quantity,
         CAST(max_quantity AS DOUBLE) max_quantity, mean_quantity, min_price, max_price,
         coalesce(price / nullif(n_price, 0), 0) AS mean_price, min_price_all, max_price_all,
         coalesce(price_all / nullif(n_line, 0), 0) AS mean_price_all,
         CAST(max_quantity - min_quantity AS DOUBLE) AS spread_quantity, max_price - min_price AS spread_price,
         max_price_all - min_price_all AS spread_price_all,
         CAST(CASE WHEN price_all IS NULL OR isnan(price_all) THEN 7 WHEN price_all < 0 THEN 0 WHEN price_all < 50 THEN 1
              WHEN price_all < 100 THEN 2 WHEN price_all < 250 THEN 3 WHEN price_all < 500 THEN 4
              WHEN price_all < 1000 THEN 5 ELSE 6 END AS DOUBLE) AS price_category
  FROM g),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR column_name IN (items, quantity, price, price_all, avg_price, min_quantity, max_quantity, mean_quantity, min_price, max_price, mean_price, min_price_all, max_price_all, mean_price_all, spread_quantity, spread_price, spread_price_all, price_category))),
b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY column_name)
SELECT id, column_name,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled
FROM l JOIN b USING (column_name)
