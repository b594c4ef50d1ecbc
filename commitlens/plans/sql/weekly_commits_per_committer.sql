SELECT committer_name, CAST(date_trunc('week', CAST((committer_date AT TIME ZONE 'UTC') AS DATE)) AS DATE) AS week_start,
       count(*)::BIGINT AS num_commits
FROM commits WHERE committer_name IS NOT NULL GROUP BY 1, 2
