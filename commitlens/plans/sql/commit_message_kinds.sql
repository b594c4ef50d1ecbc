WITH c AS (SELECT repo_url, sha, min("commit".message) AS message FROM raw_commits GROUP BY ALL),
k AS (SELECT unnest(['fix', 'feat', 'docs', 'chore', 'release']) AS kind)
SELECT repo_url, kind, count(*) FILTER (regexp_matches(message, '(?i)^' || kind || '([^\p{L}\p{N}_]|$)'))::BIGINT AS num_commits,
       num_commits::DOUBLE / count(*) AS share
FROM c, k GROUP BY repo_url, kind
