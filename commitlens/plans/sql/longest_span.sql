SELECT committer_name,
       ((epoch_us(max(committer_date)) - epoch_us(min(committer_date))) // 1000000)::BIGINT AS streak_seconds
FROM commits WHERE committer_name IS NOT NULL GROUP BY committer_name
ORDER BY streak_seconds DESC, committer_name LIMIT 1
