SELECT commit_id, committer_date AS date_text, CASE WHEN regexp_full_match(committer_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND substr(committer_date, 12, 2) <= '23' AND (committer_date LIKE '%Z' OR (TRY_CAST(substr(committer_date, -5, 2) AS INT) * 60 + TRY_CAST(substr(committer_date, -2, 2) AS INT) <= 1080 AND TRY_CAST(substr(committer_date, -2, 2) AS INT) <= 59)) THEN TRY_CAST(committer_date AS TIMESTAMPTZ) END AS committer_date
FROM commit_records
