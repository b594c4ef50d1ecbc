WITH raw_rows AS (
  SELECT repo_url, sha, "commit".author.name AS n, "commit".author.email AS e,
         CASE WHEN regexp_full_match("commit".author.date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND substr("commit".author.date, 12, 2) <= '23' AND ("commit".author.date LIKE '%Z' OR (TRY_CAST(substr("commit".author.date, -5, 2) AS INT) * 60 + TRY_CAST(substr("commit".author.date, -2, 2) AS INT) <= 1080 AND TRY_CAST(substr("commit".author.date, -2, 2) AS INT) <= 59)) THEN TRY_CAST("commit".author.date AS TIMESTAMPTZ) END AS d
  FROM raw_commits WHERE "commit".author IS NOT NULL
),
rc AS (
  SELECT repo_url, sha, n AS committer_name, e AS committer_email, d AS committer_date
  FROM (SELECT *, row_number() OVER (PARTITION BY repo_url, sha ORDER BY d, e, n NULLS FIRST) AS rn
        FROM raw_rows WHERE d IS NOT NULL)
  WHERE rn = 1
)
SELECT committer_name, count(DISTINCT repo_url)::BIGINT AS num_repos, count(*)::BIGINT AS num_commits
FROM rc WHERE committer_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT repo_url) >= 2
