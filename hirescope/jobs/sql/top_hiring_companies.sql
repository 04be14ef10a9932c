-- The 10 companies with the most distinct recent job ids.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     per_company AS (SELECT company, count(DISTINCT job_id) AS jobs FROM posting_history, bound
                     WHERE collected_at >= bound.start GROUP BY company),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY jobs DESC, company) AS INTEGER) AS rank, company, jobs FROM per_company)
SELECT rank, company, jobs FROM ranked WHERE rank <= 10
