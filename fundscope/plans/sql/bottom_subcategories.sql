-- Sub-category strings with more than 100 applications, ranked by approval share (asc), key ascending.
WITH t AS (SELECT DISTINCT id, project_subject_subcategories, project_is_approved FROM train_applications),
g AS (SELECT project_subject_subcategories, count(*) AS num, sum(project_is_approved) / count(*) AS prop_approved
      FROM t GROUP BY project_subject_subcategories)
SELECT CAST(row_number() OVER (ORDER BY prop_approved asc, project_subject_subcategories ASC NULLS LAST) AS INTEGER) AS rank,
       project_subject_subcategories, num, prop_approved
FROM g WHERE num > 100
ORDER BY rank LIMIT 20
