SELECT NULLIF(regexp_extract(lower(committer_email), '@([^@]*)$', 1), '') AS domain,
       count(*)::BIGINT AS num_commits, count(DISTINCT lower(committer_email))::BIGINT AS num_emails
FROM commits GROUP BY 1
