-- Applications and approvals of the same teacher submitted strictly earlier.
WITH t AS (SELECT DISTINCT id, teacher_id, project_submitted_datetime, project_is_approved FROM train_applications),
g AS (SELECT teacher_id, project_submitted_datetime, count(*) AS n, sum(project_is_approved) AS a FROM t GROUP BY 1, 2),
c AS (SELECT teacher_id, project_submitted_datetime,
             coalesce(sum(n) OVER w, 0) AS prior_applications, coalesce(sum(a) OVER w, 0) AS prior_approved
      FROM g WINDOW w AS (PARTITION BY teacher_id ORDER BY project_submitted_datetime
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT t.id, t.teacher_id, t.project_submitted_datetime, c.prior_applications, c.prior_approved
FROM t JOIN c ON t.teacher_id IS NOT DISTINCT FROM c.teacher_id
             AND t.project_submitted_datetime IS NOT DISTINCT FROM c.project_submitted_datetime
