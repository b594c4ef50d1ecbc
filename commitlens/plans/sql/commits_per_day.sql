SELECT CAST((committer_date AT TIME ZONE 'UTC') AS DATE) AS commit_date, count(*)::BIGINT AS num_commits FROM commits GROUP BY 1
