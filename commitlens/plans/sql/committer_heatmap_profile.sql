WITH w AS (SELECT committer_name, (committer_date AT TIME ZONE 'UTC') AS w FROM commits WHERE committer_name IS NOT NULL),
c AS (SELECT committer_name, upper(strftime(w, '%a')) AS day, CASE WHEN hour(w) <= 3 THEN '00-03' WHEN hour(w) <= 6 THEN '03-06' WHEN hour(w) <= 9 THEN '06-09' WHEN hour(w) <= 12 THEN '09-12' WHEN hour(w) <= 15 THEN '12-15' WHEN hour(w) <= 18 THEN '15-18' WHEN hour(w) <= 21 THEN '18-21' ELSE '21-00' END AS hour_block, count(*) AS n FROM w GROUP BY ALL)
SELECT committer_name, day, hour_block, n::BIGINT AS num_commits,
       n::DOUBLE / sum(n) OVER (PARTITION BY committer_name) AS share FROM c
