WITH daily AS (SELECT CAST((committer_date AT TIME ZONE 'UTC') AS DATE) AS d, count(*) AS n FROM commits GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
          FROM daily),
s AS (SELECT spine.d, coalesce(daily.n, 0) AS n FROM spine LEFT JOIN daily USING (d)),
st AS (SELECT avg(n) AS m, stddev_pop(n) AS sd FROM s)
SELECT d AS commit_date, n::BIGINT AS num_commits FROM s, st WHERE n > m + 3 * sd
