SELECT committer_name, max(committer_date) AS last_commit FROM commits
WHERE committer_name IS NOT NULL GROUP BY 1
HAVING max(committer_date) < (SELECT max(committer_date) FROM commits) - INTERVAL 2160 HOUR
