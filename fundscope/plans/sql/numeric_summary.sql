-- Five-number summary (linear interpolation), mean and null count of four numeric columns.
SELECT 'resources.quantity' AS column_name, CAST(min(quantity) AS DOUBLE) AS min, quantile_cont(quantity, 0.25) AS q1,
       quantile_cont(quantity, 0.5) AS median, avg(quantity) AS mean, quantile_cont(quantity, 0.75) AS q3,
       CAST(max(quantity) AS DOUBLE) AS max, count(*) - count(quantity) AS n_null FROM resources
UNION ALL
SELECT 'resources.price', min(price), quantile_cont(price, 0.25), quantile_cont(price, 0.5), avg(price),
       quantile_cont(price, 0.75), max(price), count(*) - count(price) FROM resources
UNION ALL
SELECT 'train_applications.teacher_number_of_previously_posted_projects',
       CAST(min(teacher_number_of_previously_posted_projects) AS DOUBLE),
       quantile_cont(teacher_number_of_previously_posted_projects, 0.25),
       quantile_cont(teacher_number_of_previously_posted_projects, 0.5),
       avg(teacher_number_of_previously_posted_projects),
       quantile_cont(teacher_number_of_previously_posted_projects, 0.75),
       CAST(max(teacher_number_of_previously_posted_projects) AS DOUBLE),
       count(*) - count(teacher_number_of_previously_posted_projects) FROM train_applications
UNION ALL
SELECT 'train_applications.project_is_approved', CAST(min(project_is_approved) AS DOUBLE),
       quantile_cont(project_is_approved, 0.25), quantile_cont(project_is_approved, 0.5), avg(project_is_approved),
       quantile_cont(project_is_approved, 0.75), CAST(max(project_is_approved) AS DOUBLE),
       count(*) - count(project_is_approved) FROM train_applications
