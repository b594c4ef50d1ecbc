SELECT commit_id, committer_name, committer_email, committer_date FROM commits
WHERE committer_date >= (SELECT max(committer_date) FROM commits) - INTERVAL 4320 HOUR
