SELECT request_id, repo_url, page_no, status, body, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at DESC, body) AS rn FROM api_pages)
WHERE rn = 1
