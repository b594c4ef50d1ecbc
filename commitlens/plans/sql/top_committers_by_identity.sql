WITH RECURSIVE nodes AS (
  SELECT DISTINCT '0' || lower(committer_email) AS node FROM commits
  UNION SELECT DISTINCT '1' || committer_name FROM commits WHERE committer_name IS NOT NULL),
e AS (
  SELECT DISTINCT '1' || committer_name AS a, '0' || lower(committer_email) AS b FROM commits WHERE committer_name IS NOT NULL
  UNION SELECT DISTINCT '0' || lower(committer_email), '1' || committer_name FROM commits WHERE committer_name IS NOT NULL
  UNION SELECT node, node FROM nodes),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
cl AS (SELECT substr(a, 2) AS email_lc, substr(min(b), 2) AS cluster_key FROM reach WHERE a LIKE '0%' GROUP BY a),
rows AS (SELECT cl.cluster_key, c.committer_name FROM commits c JOIN cl ON lower(c.committer_email) = cl.email_lc),
tot AS (SELECT cluster_key, count(*) AS num_commits FROM rows GROUP BY 1),
nm AS (SELECT cluster_key, committer_name, count(*) AS n FROM rows WHERE committer_name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT cluster_key, committer_name FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_key ORDER BY n DESC, committer_name) AS rn FROM nm) WHERE rn = 1)
SELECT tot.cluster_key, tot.num_commits::BIGINT AS num_commits, best.committer_name AS display_name
FROM tot LEFT JOIN best USING (cluster_key)
ORDER BY num_commits DESC, cluster_key LIMIT 5
