WITH RECURSIVE pairs AS (SELECT DISTINCT sha, repo_url FROM raw_commits),
e AS (SELECT DISTINCT a.repo_url AS a, b.repo_url AS b FROM pairs a JOIN pairs b ON a.sha = b.sha),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
fam AS (SELECT a AS repo_url, min(b) AS family_key FROM reach GROUP BY a)
SELECT repo_url, family_key, (count(*) OVER (PARTITION BY family_key))::BIGINT AS family_size FROM fam
