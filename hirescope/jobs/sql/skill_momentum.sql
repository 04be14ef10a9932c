-- Change of each skill's frequency and share from one snapshot to the next.
SELECT skill, collected_at, frequency,
       lag(frequency) OVER w AS prev_frequency,
       frequency - lag(frequency) OVER w AS delta,
       frequency / num_jobs AS share,
       frequency / num_jobs - lag(frequency / num_jobs) OVER w AS share_delta
FROM skill_history
WINDOW w AS (PARTITION BY skill ORDER BY collected_at)
