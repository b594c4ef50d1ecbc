WITH g AS (
  SELECT committer_name, lag(committer_date) OVER (PARTITION BY committer_name ORDER BY committer_date) AS prev,
         committer_date FROM commits WHERE committer_name IS NOT NULL),
gg AS (SELECT committer_name, prev, ((epoch_us(committer_date) - epoch_us(prev)) // 1000000)::BIGINT AS gap
       FROM g WHERE prev IS NOT NULL),
m AS (SELECT committer_name, max(gap) AS mg FROM gg GROUP BY 1)
SELECT gg.committer_name, m.mg AS max_gap_seconds, min(gg.prev) AS gap_start
FROM gg JOIN m ON gg.committer_name = m.committer_name AND gg.gap = m.mg GROUP BY 1, 2
