SELECT committer_email, count(DISTINCT committer_name)::BIGINT AS num_names,
       count(*)::BIGINT AS num_commits
FROM commits GROUP BY 1 HAVING count(DISTINCT committer_name) >= 2
