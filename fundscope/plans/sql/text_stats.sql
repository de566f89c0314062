-- Code-point length and single-blank word count of each text and of the joined essay
-- (missing text read as 'nan').
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, teacher_id, teacher_prefix, school_state, project_submitted_datetime, project_grade_category, project_subject_categories, project_subject_subcategories, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary, teacher_number_of_previously_posted_projects FROM a UNION ALL SELECT * FROM test_applications),
t AS (SELECT id, coalesce(project_title, 'nan') AS title, coalesce(project_essay_1, 'nan') AS essay_1,
             coalesce(project_essay_2, 'nan') AS essay_2, coalesce(project_essay_3, 'nan') AS essay_3,
             coalesce(project_essay_4, 'nan') AS essay_4, coalesce(project_resource_summary, 'nan') AS summary
      FROM apps),
u AS (SELECT *, essay_1 || ' ' || essay_2 || ' ' || essay_3 || ' ' || essay_4 AS project_essay FROM t)
SELECT id,
       CAST(length(title) AS INTEGER) AS title_len, CAST(len(string_split(title, ' ')) AS INTEGER) AS title_wc,
       CAST(length(essay_1) AS INTEGER) AS essay_1_len, CAST(len(string_split(essay_1, ' ')) AS INTEGER) AS essay_1_wc,
       CAST(length(essay_2) AS INTEGER) AS essay_2_len, CAST(len(string_split(essay_2, ' ')) AS INTEGER) AS essay_2_wc,
       CAST(length(essay_3) AS INTEGER) AS essay_3_len, CAST(len(string_split(essay_3, ' ')) AS INTEGER) AS essay_3_wc,
       CAST(length(essay_4) AS INTEGER) AS essay_4_len, CAST(len(string_split(essay_4, ' ')) AS INTEGER) AS essay_4_wc,
       CAST(length(summary) AS INTEGER) AS summary_len, CAST(len(string_split(summary, ' ')) AS INTEGER) AS summary_wc,
       CAST(length(project_essay) AS INTEGER) AS project_essay_len,
       CAST(len(string_split(project_essay, ' ')) AS INTEGER) AS project_essay_wc
FROM u
