-- Earlier approvals of the same teacher, and log(1+x) of numeric variables, for all applications.
WITH train AS (SELECT DISTINCT id, teacher_id, project_submitted_datetime AS submitted,
                      teacher_number_of_previously_posted_projects AS posted, project_is_approved AS approved
               FROM train_applications),
apps AS (SELECT id, 'train' AS split, teacher_id, submitted, posted FROM train
         UNION ALL
         SELECT id, 'test', teacher_id, project_submitted_datetime, teacher_number_of_previously_posted_projects
         FROM test_applications),
history AS (SELECT a.id, count(t.id) AS prior_approved
            FROM apps a LEFT JOIN train t ON t.teacher_id = a.teacher_id AND t.submitted < a.submitted AND t.approved = 1
            GROUP BY a.id),
rollup_ AS (SELECT id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_sum, min(price) AS price_min,
                   max(price) AS price_max, count(price) AS price_count, sum(quantity) AS quantity_sum,
                   min(quantity) AS quantity_min, max(quantity) AS quantity_max, avg(quantity) AS quantity_mean
            FROM resources GROUP BY id)
SELECT a.id, a.split, h.prior_approved,
       CASE WHEN posted > -1 THEN ln(1 + posted) END AS log_previous_projects,
       ln(1 + h.prior_approved) AS log_prior_approved,
       CASE WHEN price_sum > -1 THEN ln(1 + price_sum) END AS log_price_sum,
       CASE WHEN price_min > -1 THEN ln(1 + price_min) END AS log_price_min,
       CASE WHEN price_max > -1 THEN ln(1 + price_max) END AS log_price_max,
       CASE WHEN price_sum / nullif(price_count, 0) > -1 THEN ln(1 + price_sum / price_count) END AS log_price_mean,
       CASE WHEN price_sum / nullif(quantity_sum, 0) > -1 THEN ln(1 + price_sum / quantity_sum) END AS log_mean_price,
       CASE WHEN quantity_sum > -1 THEN ln(1 + quantity_sum) END AS log_quantity_sum,
       CASE WHEN quantity_min > -1 THEN ln(1 + quantity_min) END AS log_quantity_min,
       CASE WHEN quantity_max > -1 THEN ln(1 + quantity_max) END AS log_quantity_max,
       CASE WHEN quantity_mean > -1 THEN ln(1 + quantity_mean) END AS log_quantity_mean
FROM apps a JOIN history h ON h.id = a.id LEFT JOIN rollup_ r ON r.id = a.id
