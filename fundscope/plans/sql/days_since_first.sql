-- Whole 24-hour days since the earliest submission of all applications.
WITH a AS (SELECT DISTINCT id, project_submitted_datetime AS ts FROM train_applications
           UNION ALL SELECT id, project_submitted_datetime FROM test_applications)
SELECT id, CAST(floor((epoch_us(ts) - (SELECT min(epoch_us(ts)) FROM a)) / 86400000000) AS INTEGER) AS days FROM a
