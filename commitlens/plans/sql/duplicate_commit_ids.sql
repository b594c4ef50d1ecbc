SELECT batch_id, commit_id, count(*)::BIGINT AS copies FROM commit_records
WHERE commit_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
