-- Recent distinct postings per company funding stage.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url)
SELECT company_stage, count(*) AS count
FROM jobs
WHERE company_stage IS NOT NULL
GROUP BY company_stage
ORDER BY count DESC, company_stage
