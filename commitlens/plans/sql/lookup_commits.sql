WITH wanted AS (
  SELECT DISTINCT commit_id FROM commit_records
  WHERE batch_id = (SELECT max(batch_id) FROM commit_records) AND commit_id IS NOT NULL),
one AS (
  SELECT * FROM commits
  QUALIFY row_number() OVER (PARTITION BY commit_id ORDER BY committer_date, committer_email, committer_name NULLS FIRST, created_at) = 1)
SELECT w.commit_id, o.commit_id IS NOT NULL AS stored, o.committer_name, o.committer_email, o.committer_date, o.created_at
FROM wanted w LEFT JOIN one o ON w.commit_id = o.commit_id
