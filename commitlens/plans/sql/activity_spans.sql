SELECT committer_name, min(committer_date) AS first_commit, max(committer_date) AS last_commit,
       ((epoch_us(max(committer_date)) - epoch_us(min(committer_date))) // 1000000)::BIGINT AS streak_seconds
FROM commits WHERE committer_name IS NOT NULL GROUP BY committer_name
