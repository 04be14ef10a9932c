-- Per source, the latest non-null value of each metric column over the last 7 days.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM metric_history)
SELECT source,
       arg_max(role_category, collected_at) FILTER (WHERE role_category IS NOT NULL) AS role_category,
       arg_max(total_jobs, collected_at) FILTER (WHERE total_jobs IS NOT NULL) AS total_jobs,
       arg_max(avg_salary, collected_at) FILTER (WHERE avg_salary IS NOT NULL) AS avg_salary,
       arg_max(median_salary, collected_at) FILTER (WHERE median_salary IS NOT NULL) AS median_salary,
       arg_max(remote_pct, collected_at) FILTER (WHERE remote_pct IS NOT NULL) AS remote_pct,
       arg_max(top_skills, collected_at) FILTER (WHERE top_skills IS NOT NULL) AS top_skills,
       max(collected_at) AS collected_at
FROM metric_history, bound
WHERE collected_at >= bound.start
GROUP BY source
