with held as (select distinct repo_url, sha from raw_commits),
sizes as (select repo_url, count(*) as n from held group by 1),
shared as (
  select a.repo_url as repo_a, b.repo_url as repo_b, count(*) as num_shared
  from held a join held b on a.sha = b.sha and a.repo_url < b.repo_url
  group by 1, 2
)
select repo_a, repo_b, num_shared, a.n - num_shared as only_a, b.n - num_shared as only_b
from shared join sizes a on a.repo_url = repo_a join sizes b on b.repo_url = repo_b
