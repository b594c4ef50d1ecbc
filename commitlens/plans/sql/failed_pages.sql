SELECT DISTINCT request_id, repo_url, page_no, status,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.message') END END AS message
FROM api_pages WHERE NOT (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
