WITH w AS (SELECT (committer_date AT TIME ZONE 'UTC') AS w FROM commits),
c AS (SELECT isodow(w) AS day_pos, upper(strftime(w, '%a')) AS day, CASE WHEN hour(w) <= 3 THEN '00-03' WHEN hour(w) <= 6 THEN '03-06' WHEN hour(w) <= 9 THEN '06-09' WHEN hour(w) <= 12 THEN '09-12' WHEN hour(w) <= 15 THEN '12-15' WHEN hour(w) <= 18 THEN '15-18' WHEN hour(w) <= 21 THEN '18-21' ELSE '21-00' END AS hour_block FROM w)
SELECT day, sum(CASE WHEN hour_block = '00-03' THEN 1 END)::BIGINT AS h00_03, sum(CASE WHEN hour_block = '03-06' THEN 1 END)::BIGINT AS h03_06, sum(CASE WHEN hour_block = '06-09' THEN 1 END)::BIGINT AS h06_09, sum(CASE WHEN hour_block = '09-12' THEN 1 END)::BIGINT AS h09_12, sum(CASE WHEN hour_block = '12-15' THEN 1 END)::BIGINT AS h12_15, sum(CASE WHEN hour_block = '15-18' THEN 1 END)::BIGINT AS h15_18, sum(CASE WHEN hour_block = '18-21' THEN 1 END)::BIGINT AS h18_21, sum(CASE WHEN hour_block = '21-00' THEN 1 END)::BIGINT AS h21_00
FROM c GROUP BY day_pos, day ORDER BY day_pos
