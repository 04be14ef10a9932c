-- Every market snapshot of the last 7 days, newest first.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM metric_history)
SELECT source, role_category, total_jobs, avg_salary, median_salary, remote_pct, top_skills, collected_at
FROM metric_history, bound
WHERE collected_at >= bound.start
ORDER BY collected_at DESC, source
