SELECT request_id, repo_url, sha, node_id, url,
  "commit".author.name AS commit_author_name, "commit".author.email AS commit_author_email,
  "commit".author.date AS commit_author_date, "commit".committer.name AS commit_committer_name,
  "commit".committer.email AS commit_committer_email, "commit".committer.date AS commit_committer_date,
  "commit".message AS commit_message, author.login AS author_login, author.id AS author_id, author.type AS author_type,
  committer.login AS committer_login, committer.id AS committer_id, committer.type AS committer_type,
  committer.site_admin AS committer_site_admin
FROM raw_commits
