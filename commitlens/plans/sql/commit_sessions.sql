WITH g AS (
  SELECT committer_name, committer_date,
         lag(committer_date) OVER (PARTITION BY committer_name ORDER BY committer_date) AS prev
  FROM commits WHERE committer_name IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(committer_date) - epoch_us(prev) > CAST(7200000000 AS BIGINT) THEN 1 ELSE 0 END AS flag FROM g),
s AS (SELECT *, sum(flag) OVER (PARTITION BY committer_name ORDER BY committer_date
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT committer_name, min(committer_date) AS session_start, max(committer_date) AS session_end,
       count(*)::BIGINT AS num_commits
FROM s GROUP BY committer_name, sid
