SELECT strftime((committer_date AT TIME ZONE 'UTC'), '%Y-%m') AS commit_month, count(*)::BIGINT AS num_commits,
       count(DISTINCT committer_name)::BIGINT AS num_committers
FROM commits GROUP BY 1
