-- Exact number of distinct teacher ids of labelled applications (a missing id counts once).
SELECT count(DISTINCT teacher_id) + max(CASE WHEN teacher_id IS NULL THEN 1 ELSE 0 END) AS n_teachers
FROM train_applications
