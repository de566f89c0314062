-- Non-overlapping match counts of the 63 key patterns in each lower-cased text (zeros included).
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, project_title, project_essay_1 e1, project_essay_2 e2, project_essay_3 e3, project_essay_4 e4, project_resource_summary FROM a UNION ALL SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM test_applications),
s AS (SELECT id, project_title, project_resource_summary, e1, coalesce(CASE WHEN e4 IS NULL THEN e4 ELSE e2 END, '') AS e2, coalesce(e3, '') AS e3, CASE WHEN e4 IS NULL THEN e2 ELSE e4 END AS e4 FROM apps),
d AS (SELECT id, string_agg(coalesce(description, 'nan'), ' ' ORDER BY coalesce(description, 'nan'), quantity, price) AS resource_description FROM resources GROUP BY id),
f AS (SELECT s.id, coalesce(e1 || ' ' || e2, '') AS text_1, coalesce(e3 || ' ' || e4, '') AS text_2, coalesce(project_resource_summary, '') AS resource_summary, coalesce(d.resource_description, '') AS resource_description, coalesce(project_title, '') AS title FROM s LEFT JOIN d USING (id)),
l AS (SELECT id, 'text_1' AS text_column, text_1 AS t FROM f UNION ALL SELECT id, 'text_2', text_2 FROM f UNION ALL SELECT id, 'resource_summary', resource_summary FROM f UNION ALL SELECT id, 'resource_description', resource_description FROM f UNION ALL SELECT id, 'title', title FROM f),
p AS (SELECT l.id, l.text_column, l.t, unnest(['!', '\?', '@', '#', '\$', '%', '&', '\*', '\(', '\[', '\{', '\|', '-', '_', '=', '\+',
                     '\.', ':', ';', ',', '/', '\\r', '\\t', '\"', '\.\.\.', 'etc', 'http',
                     'military', 'traditional', 'charter', 'head start', 'magnet', 'year-round', 'alternative',
                     'art', 'book', 'basics', 'computer', 'laptop', 'tablet', 'kit', 'game', 'seat',
                     'food', 'cloth', 'hygiene', 'instraction', 'technolog', 'lab', 'equipment',
                     'music', 'instrument', 'nook', 'desk', 'storage', 'sport', 'exercise', 'trip', 'visitor',
                     'my students', 'our students', 'my class', 'our class']) AS pattern FROM l)
SELECT id, text_column, pattern, CAST(len(regexp_extract_all(lower(t), pattern)) AS INTEGER) AS count
FROM p
