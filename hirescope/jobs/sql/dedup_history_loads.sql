-- Stored postings equal in all columns collapse to one row with their copy count.
SELECT job_id, collected_at, count(*) AS copies
FROM posting_history
GROUP BY job_id, source, company, title, description, cleaned_description, salary_min, salary_max,
         currency, location, remote, company_stage, yc_batch, equity, url, collected_at
