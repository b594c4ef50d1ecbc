WITH f AS (SELECT committer_name, min(committer_date) AS first FROM commits
           WHERE committer_name IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('week', CAST((first AT TIME ZONE 'UTC') AS DATE)) AS DATE) AS week_start,
       count(*)::BIGINT AS new_committers
FROM f GROUP BY 1
