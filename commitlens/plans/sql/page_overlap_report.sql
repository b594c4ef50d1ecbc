WITH el AS (SELECT request_id, page_no, unnest(json_extract_string(body, '$[*].sha')) AS sha
            FROM api_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
SELECT request_id, sha, count(DISTINCT page_no)::BIGINT AS num_pages FROM el WHERE sha IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT page_no) >= 2
