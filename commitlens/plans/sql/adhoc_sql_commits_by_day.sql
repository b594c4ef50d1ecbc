SELECT upper(strftime((committer_date AT TIME ZONE 'UTC'), '%a')) AS day, count(*)::BIGINT AS num_commits FROM commits GROUP BY 1
