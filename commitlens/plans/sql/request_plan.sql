SELECT request_id, repo_url, coalesce(lookback_days, 180)::INT AS lookback_days,
       CASE WHEN starts_with(repo_url, 'https://code.example.com')
            THEN 'https://api.code.example.com/repos' || substr(repo_url, 25) ELSE repo_url END || '/commits' AS endpoint,
       requested_at - to_hours(coalesce(lookback_days, 180) * 24) AS since
FROM repos
