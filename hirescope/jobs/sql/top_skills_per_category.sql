-- The 50 most frequent recent skills within each category.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM skill_history),
     trends AS (SELECT skill, category, max(frequency) AS frequency FROM skill_history, bound
                WHERE collected_at >= bound.start GROUP BY skill, category),
     ranked AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY frequency DESC, skill) AS INTEGER) AS rank,
                       skill, frequency FROM trends)
SELECT category, rank, skill, frequency FROM ranked WHERE rank <= 50
