SELECT role, name, email, count(*)::BIGINT AS num_records FROM (
  SELECT 'author' AS role, "commit".author.name AS name, "commit".author.email AS email FROM raw_commits WHERE "commit".author IS NOT NULL
  UNION ALL
  SELECT 'committer', "commit".committer.name, "commit".committer.email FROM raw_commits WHERE "commit".committer IS NOT NULL)
GROUP BY 1, 2, 3
