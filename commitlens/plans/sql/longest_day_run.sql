WITH d AS (SELECT DISTINCT committer_name, CAST((committer_date AT TIME ZONE 'UTC') AS DATE) AS d FROM commits WHERE committer_name IS NOT NULL),
i AS (SELECT committer_name, d, d - CAST(row_number() OVER (PARTITION BY committer_name ORDER BY d) AS INT) AS island FROM d),
r AS (SELECT committer_name, min(d) AS run_start, count(*) AS run_days FROM i GROUP BY committer_name, island)
SELECT committer_name, run_days::BIGINT AS run_days, run_start FROM (
  SELECT *, row_number() OVER (PARTITION BY committer_name ORDER BY run_days DESC, run_start) AS rn FROM r)
WHERE rn = 1
