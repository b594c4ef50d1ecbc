WITH n AS (SELECT committer_name, count(*) AS c FROM commits
           WHERE committer_name IS NOT NULL GROUP BY 1)
SELECT lower(trim(nfc_normalize(committer_name))) AS norm_name, count(*)::BIGINT AS num_variants,
       sum(c)::BIGINT AS num_commits
FROM n GROUP BY 1 HAVING count(*) >= 2
