-- Recent skill trends of every category (the default filter).
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM skill_history)
SELECT skill, category, max(frequency) AS frequency
FROM skill_history, bound
WHERE collected_at >= bound.start
GROUP BY skill, category
