WITH RECURSIVE nodes AS (
  SELECT DISTINCT '0' || lower(committer_email) AS node FROM commits
  UNION SELECT DISTINCT '1' || committer_name FROM commits WHERE committer_name IS NOT NULL),
e AS (
  SELECT DISTINCT '1' || committer_name AS a, '0' || lower(committer_email) AS b FROM commits WHERE committer_name IS NOT NULL
  UNION SELECT DISTINCT '0' || lower(committer_email), '1' || committer_name FROM commits WHERE committer_name IS NOT NULL
  UNION SELECT node, node FROM nodes),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT CASE WHEN a LIKE '0%' THEN 'email' ELSE 'name' END AS kind, substr(a, 2) AS value,
       substr(min(b), 2) AS cluster_key
FROM reach GROUP BY a
