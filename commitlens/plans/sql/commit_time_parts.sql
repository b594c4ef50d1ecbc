WITH w AS (SELECT commit_id, (committer_date AT TIME ZONE 'UTC') AS w FROM commits)
SELECT commit_id, upper(strftime(w, '%a')) AS day, hour(w)::INT AS hour, CASE WHEN hour(w) <= 3 THEN '00-03' WHEN hour(w) <= 6 THEN '03-06' WHEN hour(w) <= 9 THEN '06-09' WHEN hour(w) <= 12 THEN '09-12' WHEN hour(w) <= 15 THEN '12-15' WHEN hour(w) <= 18 THEN '15-18' WHEN hour(w) <= 21 THEN '18-21' ELSE '21-00' END AS hour_block FROM w
