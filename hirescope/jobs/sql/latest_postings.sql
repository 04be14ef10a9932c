-- The 10 most recently loaded distinct postings.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url,
                     max(collected_at) AS collected_at
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY collected_at DESC, job_id, url) AS INTEGER) AS rank, * FROM jobs)
SELECT rank, job_id, company, title, source, location, salary_min, salary_max FROM ranked WHERE rank <= 10
