-- Recent distinct postings per source and the whole-number remote share.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url)
SELECT source, count(*) AS total_jobs,
       round_even(100.0 * count(*) FILTER (WHERE remote) / count(*), 0) AS remote_pct
FROM jobs
GROUP BY source
