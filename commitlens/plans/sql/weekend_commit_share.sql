SELECT committer_name, count(*)::BIGINT AS num_commits,
       count(*) FILTER (WHERE isodow((committer_date AT TIME ZONE 'UTC')) IN (6, 7))::BIGINT AS weekend_commits,
       (count(*) FILTER (WHERE isodow((committer_date AT TIME ZONE 'UTC')) IN (6, 7)))::DOUBLE / count(*) AS weekend_share
FROM commits WHERE committer_name IS NOT NULL GROUP BY 1
