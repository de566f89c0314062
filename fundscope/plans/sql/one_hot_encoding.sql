-- Index of each application's value (missing read as 'nan') among the column's distinct values.
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, teacher_id, teacher_prefix, school_state, project_submitted_datetime, project_grade_category, project_subject_categories, project_subject_subcategories, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary, teacher_number_of_previously_posted_projects FROM a UNION ALL SELECT * FROM test_applications),
l AS (SELECT id, 'school_state' AS column_name, coalesce(school_state, 'nan') AS value FROM apps
      UNION ALL SELECT id, 'project_grade_category', coalesce(project_grade_category, 'nan') FROM apps
      UNION ALL SELECT id, 'teacher_prefix', coalesce(teacher_prefix, 'nan') FROM apps),
d AS (SELECT column_name, value,
             CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS feature_index
      FROM (SELECT DISTINCT column_name, value FROM l))
SELECT l.id, l.column_name, l.value, d.feature_index FROM l JOIN d USING (column_name, value)
