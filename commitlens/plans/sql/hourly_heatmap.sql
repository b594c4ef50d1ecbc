WITH w AS (SELECT (committer_date AT TIME ZONE 'UTC') AS w FROM commits)
SELECT isodow(w)::INT AS day_pos, upper(strftime(w, '%a')) AS day, hour(w)::INT AS hour, count(*)::BIGINT AS num_commits
FROM w GROUP BY ALL
