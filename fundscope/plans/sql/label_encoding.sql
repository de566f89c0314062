-- Code-point-ordered codes of six categorical columns (missing read as 'nan'), fitted on both tables.
WITH a AS (SELECT DISTINCT id, teacher_id, teacher_prefix, school_state, project_grade_category,
                  project_subject_categories, project_subject_subcategories FROM train_applications
           UNION ALL SELECT id, teacher_id, teacher_prefix, school_state, project_grade_category,
                  project_subject_categories, project_subject_subcategories FROM test_applications),
l AS (UNPIVOT (SELECT id, coalesce(teacher_id, 'nan') AS teacher_id, coalesce(teacher_prefix, 'nan') AS teacher_prefix,
                      coalesce(school_state, 'nan') AS school_state, coalesce(project_grade_category, 'nan') AS project_grade_category,
                      coalesce(project_subject_categories, 'nan') AS project_subject_categories,
                      coalesce(project_subject_subcategories, 'nan') AS project_subject_subcategories FROM a)
      ON teacher_id, teacher_prefix, school_state, project_grade_category, project_subject_categories, project_subject_subcategories
      INTO NAME column_name VALUE value),
d AS (SELECT column_name, value, CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT column_name, value FROM l))
SELECT l.id, l.column_name, d.code FROM l JOIN d USING (column_name, value)
