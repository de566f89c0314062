-- Number of teachers per exact approval share.
WITH t AS (SELECT DISTINCT id, teacher_id, project_is_approved FROM train_applications),
g AS (SELECT teacher_id, sum(project_is_approved) / count(*) AS prop_approved FROM t GROUP BY teacher_id)
SELECT prop_approved, count(*) AS count FROM g GROUP BY prop_approved
