-- Distinct recent postings with their latest load time.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history)
SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url,
       max(collected_at) AS collected_at
FROM posting_history, bound
WHERE collected_at >= bound.start
GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url
