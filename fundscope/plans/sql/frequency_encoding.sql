-- Share of applications holding each value of 14 columns (0 for a missing value).
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, teacher_id, teacher_prefix, school_state, project_submitted_datetime, project_grade_category, project_subject_categories, project_subject_subcategories, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary, teacher_number_of_previously_posted_projects FROM a UNION ALL SELECT * FROM test_applications),
b AS (SELECT *, CAST(floor((epoch_us(project_submitted_datetime)
                 - (SELECT min(epoch_us(project_submitted_datetime)) FROM apps)) / 86400000000) AS INTEGER) AS days
      FROM apps),
l AS (SELECT id, 'school_state' AS column_name, school_state AS value FROM b
      UNION ALL SELECT id, 'teacher_id', teacher_id FROM b
      UNION ALL SELECT id, 'teacher_prefix', teacher_prefix FROM b
      UNION ALL SELECT id, 'gender_unknown', CASE WHEN teacher_prefix IN ('Ms.', 'Mrs.', 'Mr.') THEN '0' ELSE '1' END FROM b
      UNION ALL SELECT id, 'project_grade_category', project_grade_category FROM b
      UNION ALL SELECT id, 'project_subject_categories', project_subject_categories FROM b
      UNION ALL SELECT id, 'project_subject_subcategories', project_subject_subcategories FROM b
      UNION ALL SELECT id, 'teacher_number_of_previously_posted_projects', CAST(teacher_number_of_previously_posted_projects AS VARCHAR) FROM b
      UNION ALL SELECT id, 'year', CAST(year(project_submitted_datetime) AS VARCHAR) FROM b
      UNION ALL SELECT id, 'month', CAST(month(project_submitted_datetime) AS VARCHAR) FROM b
      UNION ALL SELECT id, 'day', CAST(day(project_submitted_datetime) AS VARCHAR) FROM b
      UNION ALL SELECT id, 'weekday', CAST(isodow(project_submitted_datetime) - 1 AS VARCHAR) FROM b
      UNION ALL SELECT id, 'hour', CAST(hour(project_submitted_datetime) AS VARCHAR) FROM b
      UNION ALL SELECT id, 'days', CAST(days AS VARCHAR) FROM b),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT column_name, sum(n) AS total FROM c GROUP BY 1)
SELECT l.id, l.column_name, coalesce(c.n / t.total, 0.0) AS share
FROM l LEFT JOIN c ON l.column_name = c.column_name AND l.value = c.value
       LEFT JOIN t ON l.column_name = t.column_name
