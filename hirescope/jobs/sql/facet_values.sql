-- Sorted distinct recent skill categories and posting sources.
WITH bound AS (SELECT greatest((SELECT max(date_trunc('day', collected_at)) FROM posting_history),
                               (SELECT max(date_trunc('day', collected_at)) FROM skill_history))
                      + INTERVAL 1 DAY - INTERVAL 7 DAY AS start)
SELECT facet, value FROM (
    SELECT DISTINCT 'category' AS facet, category AS value FROM skill_history, bound
    WHERE collected_at >= bound.start AND category IS NOT NULL
    UNION
    SELECT DISTINCT 'source' AS facet, source AS value FROM posting_history, bound
    WHERE collected_at >= bound.start AND source IS NOT NULL)
ORDER BY facet, value
