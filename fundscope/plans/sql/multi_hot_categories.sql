-- Distinct lower-cased comma tokens (untrimmed, missing value gives '') of five columns per
-- application, numbered per column in code-point order.
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, teacher_id, teacher_prefix, school_state, project_submitted_datetime, project_grade_category, project_subject_categories, project_subject_subcategories, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary, teacher_number_of_previously_posted_projects FROM a UNION ALL SELECT * FROM test_applications),
l AS (SELECT id, 'teacher_prefix' AS column_name, coalesce(teacher_prefix, '') AS v FROM apps
      UNION ALL SELECT id, 'school_state', coalesce(school_state, '') FROM apps
      UNION ALL SELECT id, 'project_grade_category', coalesce(project_grade_category, '') FROM apps
      UNION ALL SELECT id, 'project_subject_categories', coalesce(project_subject_categories, '') FROM apps
      UNION ALL SELECT id, 'project_subject_subcategories', coalesce(project_subject_subcategories, '') FROM apps),
t AS (SELECT DISTINCT id, column_name, unnest(string_split(lower(v), ',')) AS token FROM l),
d AS (SELECT column_name, token,
             CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY token COLLATE "C") - 1 AS INTEGER) AS feature_index
      FROM (SELECT DISTINCT column_name, token FROM t))
SELECT t.id, t.column_name, t.token, d.feature_index FROM t JOIN d USING (column_name, token)
