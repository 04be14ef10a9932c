-- Stored postings loaded within the 7 days before the default as_of, repeats kept.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history)
SELECT job_id, source, company, title, salary_min, salary_max, location, remote, url, collected_at
FROM posting_history, bound
WHERE collected_at >= bound.start
