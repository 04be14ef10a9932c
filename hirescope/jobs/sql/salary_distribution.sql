-- Quartiles (linear interpolation) of recent salary midpoints per source.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     jobs AS (SELECT job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url
              FROM posting_history, bound WHERE collected_at >= bound.start
              GROUP BY job_id, source, company, title, salary_min, salary_max, location, remote, company_stage, yc_batch, url),
     mids AS (SELECT source, (CAST(salary_min AS DOUBLE) + CAST(salary_max AS DOUBLE)) / 2.0 AS mid FROM jobs
              WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0 AND salary_max <> 0)
SELECT source, count(*) AS n, min(mid) AS min, quantile_cont(mid, 0.25) AS p25, quantile_cont(mid, 0.5) AS p50,
       quantile_cont(mid, 0.75) AS p75, max(mid) AS max
FROM mids
GROUP BY source
