-- The earliest skill snapshot stamped with the default run time: the start of the day after the latest snapshot.
WITH first AS (SELECT min(collected_at) AS t FROM skill_history),
     as_of AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY AS t FROM skill_history)
SELECT s.skill, s.category, s.frequency, as_of.t AS collected_at
FROM skill_history s, first, as_of
WHERE s.collected_at = first.t
