WITH p AS (SELECT request_id, count(DISTINCT page_no) AS num_pages,
                  bool_or(NOT (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)) AS failed FROM api_pages GROUP BY 1),
s AS (SELECT request_id, count(DISTINCT sha) AS num_commits FROM (
        SELECT request_id, unnest(json_extract_string(body, '$[*].sha')) AS sha FROM api_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
      GROUP BY 1)
SELECT r.request_id, r.repo_url, coalesce(p.num_pages, 0)::BIGINT AS num_pages,
       coalesce(s.num_commits, 0)::BIGINT AS num_commits, coalesce(p.failed, false) AS failed
FROM repos r LEFT JOIN p USING (request_id) LEFT JOIN s USING (request_id)
