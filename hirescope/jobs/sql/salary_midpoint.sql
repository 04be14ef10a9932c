-- Salary midpoint per distinct stored posting: mean of min and max when both are set and non-zero.
SELECT DISTINCT job_id, collected_at,
       CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0 AND salary_max <> 0
            THEN (CAST(salary_min AS DOUBLE) + CAST(salary_max AS DOUBLE)) / 2.0 END AS salary_mid
FROM posting_history
