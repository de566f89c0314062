-- Every resource line with the global 90th percentiles (linear interpolation) and flags.
WITH r AS (SELECT id, description, quantity, price, quantity * price AS ttl_cost FROM resources),
m AS (SELECT id, description, quantity, price, ttl_cost,
             (SELECT quantile_cont(price, 0.9) FROM r) AS pp, (SELECT quantile_cont(quantity, 0.9) FROM r) AS pq,
             (SELECT quantile_cont(ttl_cost, 0.9) FROM r) AS pc FROM r)
SELECT id, description, quantity, price, ttl_cost,
       pp AS price_90_perc, pq AS quant_90_perc, pc AS ttl_cost_90_perc,
       price >= pp AS abv_price_90_perc, quantity >= pq AS abv_quant_90_perc, ttl_cost >= pc AS abv_ttl_cost_90_perc
FROM m
