-- Distance between the labelled applications and those to score, for each category and each number.
WITH apps AS (SELECT DISTINCT *, true AS in_train FROM (SELECT * EXCLUDE (project_is_approved) FROM train_applications)
              UNION ALL SELECT DISTINCT *, false FROM test_applications),
lines AS (SELECT id, count(price) AS price_count, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_sum,
                 min(price) AS price_min, max(price) AS price_max, max(price) - min(price) AS price_range,
                 CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) / nullif(count(price), 0) AS price_mean,
                 count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS price_unique,
                 sum(quantity) AS quantity_sum, min(quantity) AS quantity_min, max(quantity) AS quantity_max,
                 avg(quantity) AS quantity_mean,
                 CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) / nullif(sum(quantity), 0) AS mean_price
          FROM resources GROUP BY id),
texts AS (SELECT id, in_train, teacher_number_of_previously_posted_projects, project_submitted_datetime AS ts,
                 coalesce(project_title, 'nan') AS title,
                 coalesce(project_essay_1, 'nan') AS essay_1,
                 coalesce(project_essay_2, 'nan') AS essay_2,
                 coalesce(project_essay_3, 'nan') AS essay_3,
                 coalesce(project_essay_4, 'nan') AS essay_4,
                 coalesce(project_resource_summary, 'nan') AS summary
          FROM apps),
essays AS (SELECT *, essay_1 || ' ' || essay_2 || ' ' || essay_3 || ' ' || essay_4 AS project_essay FROM texts),
wide AS (SELECT in_train, teacher_number_of_previously_posted_projects,
                length(title) AS title_len, len(string_split(title, ' ')) AS title_wc,
                length(essay_1) AS essay_1_len, len(string_split(essay_1, ' ')) AS essay_1_wc,
                length(essay_2) AS essay_2_len, len(string_split(essay_2, ' ')) AS essay_2_wc,
                length(essay_3) AS essay_3_len, len(string_split(essay_3, ' ')) AS essay_3_wc,
                length(essay_4) AS essay_4_len, len(string_split(essay_4, ' ')) AS essay_4_wc,
                length(summary) AS summary_len, len(string_split(summary, ' ')) AS summary_wc,
                length(project_essay) AS project_essay_len, len(string_split(project_essay, ' ')) AS project_essay_wc,
                year(ts) AS year, month(ts) AS month, day(ts) AS day, quarter(ts) AS quarter, isodow(ts) - 1 AS weekday,
                hour(ts) AS hour, minute(ts) AS minute, epoch_us(ts) * 1000 AS epoch_ns, lines.* EXCLUDE (id)
         FROM essays LEFT JOIN lines USING (id)),
numbers AS (UNPIVOT (SELECT in_train, CAST(COLUMNS(* EXCLUDE (in_train)) AS DOUBLE) FROM wide)
            ON * EXCLUDE (in_train) INTO NAME column_name VALUE value),
categories AS (UNPIVOT (SELECT in_train, coalesce(teacher_id, 'nan') AS teacher_id, coalesce(teacher_prefix, 'nan') AS teacher_prefix, coalesce(school_state, 'nan') AS school_state, coalesce(project_grade_category, 'nan') AS project_grade_category, coalesce(project_subject_categories, 'nan') AS project_subject_categories, coalesce(project_subject_subcategories, 'nan') AS project_subject_subcategories FROM apps)
               ON * EXCLUDE (in_train) INTO NAME column_name VALUE value),
number_counts AS (SELECT column_name, value, count(*) FILTER (in_train) AS a, count(*) FILTER (NOT in_train) AS b
                  FROM numbers GROUP BY ALL),
number_shares AS (SELECT column_name, sum(a) OVER whole AS n_train, sum(b) OVER whole AS n_test,
                         sum(a) OVER upto / nullif(sum(a) OVER whole, 0) AS p, sum(b) OVER upto / nullif(sum(b) OVER whole, 0) AS q
                  FROM number_counts WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY value)),
category_counts AS (SELECT column_name, value, count(*) FILTER (in_train) AS a, count(*) FILTER (NOT in_train) AS b
                    FROM categories GROUP BY ALL),
category_sizes AS (SELECT *, sum(a) OVER (PARTITION BY column_name) AS n_train, sum(b) OVER (PARTITION BY column_name) AS n_test
                   FROM category_counts)
SELECT column_name, 'number' AS kind, CAST(n_train AS BIGINT) AS n_train, CAST(n_test AS BIGINT) AS n_test,
       max(abs(p - q)) AS distance, CAST(NULL AS DOUBLE) AS unseen_share
FROM number_shares GROUP BY ALL
UNION ALL
SELECT column_name, 'category', CAST(n_train AS BIGINT), CAST(n_test AS BIGINT),
       sum(abs(a / nullif(n_train, 0) - b / nullif(n_test, 0))) / 2, coalesce(sum(b) FILTER (a = 0), 0) / nullif(n_test, 0)
FROM category_sizes GROUP BY column_name, n_train, n_test
