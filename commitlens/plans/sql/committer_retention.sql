with months as (
  select distinct committer_name, year(t) * 12 + month(t) - 1 as m
  from (select committer_name, committer_date at time zone 'UTC' as t from commits where committer_name is not null)
),
cohorts as (select committer_name, min(m) as c from months group by 1),
sizes as (select c, count(*) as cohort_size from cohorts group by 1)
select printf('%04d-%02d', c // 12, c % 12 + 1) as cohort_month, cast(m - c as int) as months_since,
       any_value(cohort_size) as cohort_size, count(*) as num_active, count(*) / any_value(cohort_size) as retention
from months join cohorts using (committer_name) join sizes using (c)
group by c, m
