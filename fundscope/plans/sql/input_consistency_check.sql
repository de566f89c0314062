-- Ids checked and failed by each check between applications, resource lines and template.
WITH train AS (SELECT id, count(*) AS n FROM train_applications GROUP BY id),
test AS (SELECT DISTINCT id FROM test_applications),
apps AS (SELECT id FROM train UNION SELECT id FROM test),
lines AS (SELECT DISTINCT id FROM resources),
template AS (SELECT DISTINCT id FROM sample_submission)
SELECT 'application_without_resources' AS "check", count(*) AS n_checked,
       count(*) FILTER (id NOT IN (SELECT id FROM lines)) AS n_failed FROM apps
UNION ALL
SELECT 'resources_without_application', count(*), count(*) FILTER (id NOT IN (SELECT id FROM apps)) FROM lines
UNION ALL
SELECT 'template_without_application', count(*), count(*) FILTER (id NOT IN (SELECT id FROM test)) FROM template
UNION ALL
SELECT 'application_without_template', count(*), count(*) FILTER (id NOT IN (SELECT id FROM template)) FROM test
UNION ALL
SELECT 'in_both_splits', count(*), count(*) FILTER (id IN (SELECT id FROM test)) FROM train
UNION ALL
SELECT 'repeated_application', count(*), count(*) FILTER (n > 1) FROM train
