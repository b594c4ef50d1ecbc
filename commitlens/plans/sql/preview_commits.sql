SELECT commit_id, committer_name, committer_email, committer_date, created_at
FROM commits ORDER BY commit_id LIMIT 20
