WITH pg AS (SELECT DISTINCT request_id, page_no, body FROM api_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
el AS (SELECT request_id, page_no, unnest(json_extract(body, '$[*]')) AS e FROM pg),
f AS (SELECT request_id, page_no, json_extract_string(e, '$.sha') AS commit_id,
             json_extract_string(e, '$.commit.author.name') AS committer_name,
             json_extract_string(e, '$.commit.author.email') AS committer_email,
             json_extract_string(e, '$.commit.author.date') AS date_text FROM el)
SELECT request_id, page_no, commit_id, committer_name, committer_email, date_text, CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND substr(date_text, 12, 2) <= '23' AND (date_text LIKE '%Z' OR (TRY_CAST(substr(date_text, -5, 2) AS INT) * 60 + TRY_CAST(substr(date_text, -2, 2) AS INT) <= 1080 AND TRY_CAST(substr(date_text, -2, 2) AS INT) <= 59)) THEN TRY_CAST(date_text AS TIMESTAMPTZ) END AS committer_date FROM f
