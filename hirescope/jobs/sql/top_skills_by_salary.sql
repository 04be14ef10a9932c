-- The 20 recent skills with the highest mean salary.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM skill_history),
     trends AS (SELECT skill, category, max(avg_salary) AS avg_salary FROM skill_history, bound
                WHERE collected_at >= bound.start GROUP BY skill, category),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, skill) AS INTEGER) AS rank, skill, category, avg_salary
                FROM trends WHERE avg_salary IS NOT NULL)
SELECT rank, skill, category, avg_salary FROM ranked WHERE rank <= 20
