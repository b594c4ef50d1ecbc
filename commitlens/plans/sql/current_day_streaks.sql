WITH a AS (SELECT max(CAST((committer_date AT TIME ZONE 'UTC') AS DATE)) AS as_of FROM commits),
d AS (SELECT DISTINCT committer_name, CAST((committer_date AT TIME ZONE 'UTC') AS DATE) AS d FROM commits, a
      WHERE committer_name IS NOT NULL AND CAST((committer_date AT TIME ZONE 'UTC') AS DATE) <= a.as_of),
i AS (SELECT committer_name, d, d - CAST(row_number() OVER (PARTITION BY committer_name ORDER BY d) AS INT) AS island FROM d),
r AS (SELECT committer_name, max(d) AS run_end, count(*) AS run_days FROM i GROUP BY committer_name, island)
SELECT committer_name, run_days::BIGINT AS streak_days FROM r, a WHERE r.run_end >= a.as_of - 1
