-- The 20 most frequent recent skills.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM skill_history),
     trends AS (SELECT skill, category, max(frequency) AS frequency FROM skill_history, bound
                WHERE collected_at >= bound.start GROUP BY skill, category),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY frequency DESC, skill) AS INTEGER) AS rank, skill, category, frequency
                FROM trends)
SELECT rank, skill, category, frequency FROM ranked WHERE rank <= 20
