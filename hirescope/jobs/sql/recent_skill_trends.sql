-- Per skill, the maximum of each measure over the last 7 days of snapshots.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM skill_history)
SELECT skill, category, max(frequency) AS frequency, max(tfidf_score) AS tfidf_score, max(avg_salary) AS avg_salary,
       max(num_jobs) AS num_jobs, max(collected_at) AS collected_at
FROM skill_history, bound
WHERE collected_at >= bound.start
GROUP BY skill, category
ORDER BY frequency DESC, skill
