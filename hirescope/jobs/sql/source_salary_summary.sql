-- Rows and mean minimum salary per source over the whole stored history.
SELECT source, count(*) AS jobs, avg(salary_min) AS avg_salary_min
FROM posting_history
GROUP BY source
ORDER BY jobs DESC, source
