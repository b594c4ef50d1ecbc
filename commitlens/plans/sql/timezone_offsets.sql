SELECT CASE WHEN committer_date LIKE '%Z' THEN 0
            ELSE (CASE WHEN substr(committer_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr(committer_date, -5, 2) AS INT) * 60 + CAST(substr(committer_date, -2, 2) AS INT)) END::INT AS offset_minutes,
       count(*)::BIGINT AS num_records
FROM commit_records
WHERE regexp_full_match(committer_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
GROUP BY 1
