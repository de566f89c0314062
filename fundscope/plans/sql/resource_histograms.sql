-- Counts of six filtered series in 100 equal-width bins, empty bins included.
WITH s AS (SELECT 'quantity_lt_100' AS series, CAST(quantity AS DOUBLE) AS x FROM resources WHERE quantity < 100
           UNION ALL SELECT 'quantity_ge_100', quantity FROM resources WHERE quantity >= 100
           UNION ALL SELECT 'price_lt_1000', price FROM resources WHERE price < 1000
           UNION ALL SELECT 'price_ge_1000', price FROM resources WHERE price >= 1000
           UNION ALL SELECT 'ttl_cost', quantity * price FROM resources WHERE quantity * price IS NOT NULL
           UNION ALL SELECT 'ttl_cost_gt_1000', quantity * price FROM resources WHERE quantity * price > 1000),
b AS (SELECT series, min(x) AS lo, max(x) AS hi FROM s GROUP BY series),
c AS (SELECT s.series, CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((s.x - b.lo) / ((b.hi - b.lo) / 100)) AS INTEGER), 99) END AS bin,
             count(*) AS n
      FROM s JOIN b USING (series) GROUP BY 1, 2),
g AS (SELECT series, lo, hi, CAST(unnest(range(0, 100)) AS INTEGER) AS bin FROM b)
SELECT g.series, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 100) AS bin_low, g.lo + (g.bin + 1) * ((g.hi - g.lo) / 100) AS bin_high,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (series, bin)
