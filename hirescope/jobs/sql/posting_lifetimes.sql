-- Per posting: first and last load, distinct loads, days open, and the latest load's company and title.
SELECT job_id, min(source) AS source, arg_max(company, collected_at) AS company, arg_max(title, collected_at) AS title,
       min(collected_at) AS first_loaded, max(collected_at) AS last_loaded, count(DISTINCT collected_at) AS loads,
       CAST(date_diff('day', CAST(min(collected_at) AS DATE), CAST(max(collected_at) AS DATE)) AS INTEGER) AS open_days
FROM posting_history
GROUP BY job_id
