-- Recent per-source counts and remote share, with the latest snapshot salaries.
WITH bound AS (SELECT greatest((SELECT max(date_trunc('day', collected_at)) FROM posting_history),
                               (SELECT max(date_trunc('day', collected_at)) FROM metric_history))
                      + INTERVAL 1 DAY - INTERVAL 7 DAY AS start),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url),
     stats AS (SELECT source, count(*) AS total_jobs,
                      round_even(100.0 * count(*) FILTER (WHERE remote) / count(*), 0) AS remote_pct
               FROM jobs GROUP BY source),
     latest AS (SELECT source,
                       arg_max(avg_salary, collected_at) FILTER (WHERE avg_salary IS NOT NULL) AS avg_salary,
                       arg_max(median_salary, collected_at) FILTER (WHERE median_salary IS NOT NULL) AS median_salary
                FROM metric_history, bound WHERE collected_at >= bound.start GROUP BY source)
SELECT s.source, s.total_jobs, s.remote_pct, l.avg_salary, l.median_salary
FROM stats s LEFT JOIN latest l ON s.source = l.source
