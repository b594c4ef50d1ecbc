WITH el AS (SELECT request_id, unnest(json_extract(body, '$[*]')) AS e FROM api_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
f AS (SELECT request_id, json_extract_string(e, '$.sha') AS sha, json_extract_string(e, '$.commit.author.date') AS t FROM el),
g AS (SELECT DISTINCT request_id FROM api_pages WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
c AS (SELECT f.request_id, count(DISTINCT sha) AS num_commits,
             count(DISTINCT CASE WHEN (CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND substr(t, 12, 2) <= '23' AND (t LIKE '%Z' OR (TRY_CAST(substr(t, -5, 2) AS INT) * 60 + TRY_CAST(substr(t, -2, 2) AS INT) <= 1080 AND TRY_CAST(substr(t, -2, 2) AS INT) <= 59)) THEN TRY_CAST(t AS TIMESTAMPTZ) END) < r.requested_at - to_hours(coalesce(r.lookback_days, 180) * 24) THEN sha END) AS num_late
      FROM f LEFT JOIN repos r USING (request_id) GROUP BY 1)
SELECT g.request_id, coalesce(c.num_commits, 0)::BIGINT AS num_commits, coalesce(c.num_late, 0)::BIGINT AS num_late
FROM g LEFT JOIN c USING (request_id)
