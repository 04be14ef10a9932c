-- Headline figures over the window ending at the day after the latest posting or skill load.
WITH bound AS (SELECT greatest((SELECT max(date_trunc('day', collected_at)) FROM posting_history),
                               (SELECT max(date_trunc('day', collected_at)) FROM skill_history))
                      + INTERVAL 1 DAY - INTERVAL 7 DAY AS start),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url,
                     max(collected_at) AS collected_at
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url),
     stats AS (SELECT source, round_even(100.0 * count(*) FILTER (WHERE remote) / count(*), 0) AS pct FROM jobs GROUP BY source),
     skills AS (SELECT DISTINCT skill FROM skill_history, bound WHERE collected_at >= bound.start)
SELECT (SELECT count(*) FROM jobs) AS total_jobs,
       (SELECT count(DISTINCT source) FROM jobs) AS sources,
       (SELECT count(*) FROM skills) AS skills,
       (SELECT round_even(avg(pct), 0) FROM stats) AS remote_pct,
       (SELECT max(collected_at) FROM jobs) AS last_updated
