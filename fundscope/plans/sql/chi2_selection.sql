-- Chi-squared score of each labelled TF-IDF feature (named text_column:term) against approval;
-- the 1000 best, ties (scores equal to 9 decimals) by name.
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
      FROM tf JOIN v USING (text_column, term) JOIN n USING (text_column)),
wt AS (SELECT id, text_column || ':' || term AS feature, w / sqrt(sum(w * w) OVER (PARTITION BY text_column, id)) AS value FROM w),
lab AS (SELECT DISTINCT id, project_is_approved AS label FROM train_applications),
f AS (SELECT wt.feature, sum(CASE WHEN lab.label = 1 THEN wt.value ELSE 0 END) AS s1,
             sum(CASE WHEN lab.label = 0 THEN wt.value ELSE 0 END) AS s0
      FROM wt JOIN lab USING (id) GROUP BY 1),
fc AS (SELECT f.*, (SELECT count(*) FROM lab) AS n, (SELECT sum(label) FROM lab) AS n1 FROM f),
c AS (SELECT feature,
             CASE WHEN (n - n1) / n * (s0 + s1) > 0 THEN (s0 - (n - n1) / n * (s0 + s1)) ** 2 / ((n - n1) / n * (s0 + s1)) ELSE 0 END
           + CASE WHEN n1 / n * (s0 + s1) > 0 THEN (s1 - n1 / n * (s0 + s1)) ** 2 / (n1 / n * (s0 + s1)) ELSE 0 END AS chi2
      FROM fc)
SELECT feature, chi2, CAST(row_number() OVER (ORDER BY round(chi2, 9) DESC, feature COLLATE "C") AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 1000
