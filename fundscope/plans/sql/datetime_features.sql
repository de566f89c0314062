-- Calendar fields and epoch nanoseconds of each distinct application's submission time.
WITH a AS (SELECT DISTINCT id, project_submitted_datetime AS ts FROM train_applications
           UNION ALL SELECT id, project_submitted_datetime FROM test_applications)
SELECT id, year(ts) AS year, month(ts) AS month, day(ts) AS day, quarter(ts) AS quarter,
       isodow(ts) - 1 AS weekday, hour(ts) AS hour, minute(ts) AS minute,
       epoch_us(ts) * 1000 AS epoch_ns
FROM a
