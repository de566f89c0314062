-- Approval share per project_subject_categories over distinct labelled applications, with the unweighted mean of the
-- group shares and an above-mean flag.
WITH t AS (SELECT DISTINCT id, project_subject_categories, project_is_approved FROM train_applications),
g AS (SELECT project_subject_categories, sum(project_is_approved) AS ttl_approved, count(*) AS num,
             sum(project_is_approved) / count(*) AS prop_approved
      FROM t GROUP BY project_subject_categories)
SELECT project_subject_categories, ttl_approved, num, prop_approved,
       (SELECT avg(prop_approved) FROM g) AS avg_approved,
       prop_approved > (SELECT avg(prop_approved) FROM g) AS above
FROM g
