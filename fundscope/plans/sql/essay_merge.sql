-- Two texts per application from the four-essay and two-essay forms.
WITH a AS (SELECT DISTINCT id, project_essay_1 e1, project_essay_2 e2, project_essay_3 e3, project_essay_4 e4 FROM train_applications
           UNION ALL SELECT id, project_essay_1, project_essay_2, project_essay_3, project_essay_4 FROM test_applications),
s AS (SELECT id, e1, coalesce(CASE WHEN e4 IS NULL THEN e4 ELSE e2 END, '') AS e2,
             coalesce(e3, '') AS e3, CASE WHEN e4 IS NULL THEN e2 ELSE e4 END AS e4 FROM a)
SELECT id, e1 || ' ' || e2 AS text_1, e3 || ' ' || e4 AS text_2 FROM s
