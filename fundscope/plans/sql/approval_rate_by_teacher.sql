-- Approved count, application count and approval share per teacher.
WITH t AS (SELECT DISTINCT id, teacher_id, project_is_approved FROM train_applications)
SELECT teacher_id, sum(project_is_approved) AS ttl_approved, count(*) AS num,
       sum(project_is_approved) / count(*) AS prop_approved
FROM t GROUP BY teacher_id
