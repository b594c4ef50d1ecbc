SELECT committer_name, count(*)::BIGINT AS num_counts
FROM commits WHERE committer_name IS NOT NULL GROUP BY committer_name
