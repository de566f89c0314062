-- Distinct shared lower-cased pieces (split at non-word characters, empty piece included) of each
-- pair of the five texts.
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, project_title, project_essay_1 e1, project_essay_2 e2, project_essay_3 e3, project_essay_4 e4, project_resource_summary FROM a UNION ALL SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM test_applications),
s AS (SELECT id, project_title, project_resource_summary, e1, coalesce(CASE WHEN e4 IS NULL THEN e4 ELSE e2 END, '') AS e2, coalesce(e3, '') AS e3, CASE WHEN e4 IS NULL THEN e2 ELSE e4 END AS e4 FROM apps),
d AS (SELECT id, string_agg(coalesce(description, 'nan'), ' ' ORDER BY coalesce(description, 'nan'), quantity, price) AS resource_description FROM resources GROUP BY id),
f AS (SELECT s.id, coalesce(e1 || ' ' || e2, '') AS text_1, coalesce(e3 || ' ' || e4, '') AS text_2, coalesce(project_resource_summary, '') AS resource_summary, coalesce(d.resource_description, '') AS resource_description, coalesce(project_title, '') AS title FROM s LEFT JOIN d USING (id)),
l AS (SELECT id, 'text_1' AS text_column, text_1 AS t FROM f UNION ALL SELECT id, 'text_2', text_2 FROM f UNION ALL SELECT id, 'resource_summary', resource_summary FROM f UNION ALL SELECT id, 'resource_description', resource_description FROM f UNION ALL SELECT id, 'title', title FROM f),
w AS (SELECT id, text_column, list_distinct(string_split_regex(lower(t), '[^\p{L}\p{N}_]')) AS ws FROM l),
o AS (SELECT * FROM (VALUES ('text_1', 0), ('text_2', 1), ('resource_summary', 2), ('resource_description', 3), ('title', 4)) v(text_column, pos))
SELECT a.id, a.text_column AS text_a, b.text_column AS text_b,
       CAST(len(list_intersect(a.ws, b.ws)) AS INTEGER) AS common
FROM w a JOIN o oa ON a.text_column = oa.text_column
JOIN w b ON a.id = b.id JOIN o ob ON b.text_column = ob.text_column
WHERE oa.pos < ob.pos
