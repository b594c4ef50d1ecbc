SELECT sha, count(DISTINCT repo_url)::BIGINT AS num_repos FROM raw_commits
GROUP BY 1 HAVING count(DISTINCT repo_url) >= 2
