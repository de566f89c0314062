-- L2-normalised TF-IDF of title (400 terms), joined essay (4000) and resource summary (400);
-- vocabulary by total count (ties by term), idf = ln((1+n)/(1+df)) + 1.
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM a UNION ALL SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM test_applications),
docs AS (SELECT id, 'title' AS text_column, project_title AS text FROM apps
         UNION ALL SELECT id, 'project_essay', coalesce(project_essay_1, 'nan') || ' ' || coalesce(project_essay_2, 'nan')
                   || ' ' || coalesce(project_essay_3, 'nan') || ' ' || coalesce(project_essay_4, 'nan') FROM apps
         UNION ALL SELECT id, 'resource_summary', project_resource_summary FROM apps),
n AS (SELECT text_column, count(*) AS n_docs FROM docs GROUP BY 1),
t AS (SELECT id, text_column, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM docs),
tf AS (SELECT text_column, id, term, count(*) AS tf FROM t GROUP BY 1, 2, 3),
st AS (SELECT text_column, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY 1, 2),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text_column ORDER BY total DESC, term COLLATE "C") AS rk FROM st)
      WHERE rk <= CASE text_column WHEN 'title' THEN 400 WHEN 'project_essay' THEN 4000 ELSE 400 END),
w AS (SELECT tf.id, tf.text_column, tf.term, tf.tf * (ln((1.0 + n.n_docs) / (1.0 + v.df)) + 1.0) AS w
      FROM tf JOIN v USING (text_column, term) JOIN n USING (text_column))
SELECT id, text_column, term, w / sqrt(sum(w * w) OVER (PARTITION BY text_column, id)) AS weight FROM w
