-- Cleaned text: lower-case, split on the blank, drop empty tokens, stop words, single ASCII
-- punctuation characters, 'title', 'come' and all-digit tokens, map to lemmas, rejoin in order.
WITH a AS (SELECT DISTINCT * FROM train_applications), apps AS (SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM a UNION ALL SELECT id, project_title, project_essay_1, project_essay_2, project_essay_3, project_essay_4, project_resource_summary FROM test_applications),
docs AS (SELECT id, 'project_essay' AS text_column,
                coalesce(project_essay_1, 'nan') || ' ' || coalesce(project_essay_2, 'nan') || ' ' ||
                coalesce(project_essay_3, 'nan') || ' ' || coalesce(project_essay_4, 'nan') AS text FROM apps
         UNION ALL SELECT id, 'title', coalesce(project_title, 'nan') FROM apps
         UNION ALL SELECT id, 'resource_summary', coalesce(project_resource_summary, 'nan') FROM apps),
s AS (SELECT id, text_column, string_split(lower(text), ' ') AS toks FROM docs),
t AS (SELECT id, text_column, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM s),
k AS (SELECT * FROM t
      WHERE token <> ''
        AND NOT list_contains(['!', '"', '#', '$', '%', '&', '''', '(', ')', '*', '+', ',', '-', '.', '/', ':', ';', '<', '=', '>', '?', '@', '[', '\', ']', '^', '_', '`', '{', '|', '}', '~', 'title', 'come'], token)
        AND NOT regexp_full_match(token, '\p{Nd}+')
        AND token NOT IN (SELECT word FROM stop_words)),
m AS (SELECT k.id, k.text_column, k.pos, coalesce(x.lemma, k.token) AS token FROM k LEFT JOIN lemma_lexicon x ON k.token = x.token),
r AS (SELECT id, text_column, string_agg(token, ' ' ORDER BY pos) AS clean_text FROM m GROUP BY 1, 2)
SELECT d.id, d.text_column, coalesce(r.clean_text, '') AS clean_text FROM docs d LEFT JOIN r USING (id, text_column)
