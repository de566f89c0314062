-- Teachers whose application count reaches the tenth largest count (ties kept).
WITH t AS (SELECT DISTINCT id, teacher_id FROM train_applications),
c AS (SELECT teacher_id, count(*) AS count FROM t GROUP BY teacher_id)
SELECT teacher_id, count FROM c
WHERE count >= (SELECT min(count) FROM (SELECT count FROM c ORDER BY count DESC LIMIT 10))
