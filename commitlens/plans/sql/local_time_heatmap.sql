WITH r AS (SELECT commit_id, batch_id, committer_date AS t FROM commit_records
           WHERE commit_id IS NOT NULL AND (CASE WHEN regexp_full_match(committer_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') AND substr(committer_date, 12, 2) <= '23' AND (committer_date LIKE '%Z' OR (TRY_CAST(substr(committer_date, -5, 2) AS INT) * 60 + TRY_CAST(substr(committer_date, -2, 2) AS INT) <= 1080 AND TRY_CAST(substr(committer_date, -2, 2) AS INT) <= 59)) THEN TRY_CAST(committer_date AS TIMESTAMPTZ) END) IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY commit_id ORDER BY batch_id, t) AS rn FROM r) WHERE rn = 1),
w AS (SELECT CAST(substr(t, 1, 19) AS TIMESTAMP) AS w FROM f)
SELECT isodow(w)::INT AS day_pos, upper(strftime(w, '%a')) AS day, CASE WHEN hour(w) <= 3 THEN '00-03' WHEN hour(w) <= 6 THEN '03-06' WHEN hour(w) <= 9 THEN '06-09' WHEN hour(w) <= 12 THEN '09-12' WHEN hour(w) <= 15 THEN '12-15' WHEN hour(w) <= 18 THEN '15-18' WHEN hour(w) <= 21 THEN '18-21' ELSE '21-00' END AS hour_block, count(*)::BIGINT AS num_commits
FROM w GROUP BY ALL
