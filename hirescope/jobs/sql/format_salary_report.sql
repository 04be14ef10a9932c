-- Latest snapshot salaries as display text: cents, N/A when missing.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM metric_history),
     latest AS (SELECT source,
                       arg_max(avg_salary, collected_at) FILTER (WHERE avg_salary IS NOT NULL) AS avg_salary,
                       arg_max(median_salary, collected_at) FILTER (WHERE median_salary IS NOT NULL) AS median_salary
                FROM metric_history, bound WHERE collected_at >= bound.start GROUP BY source)
SELECT source,
       coalesce(CAST(round_even(avg_salary * 100.0, 0) / 100.0 AS VARCHAR), 'N/A') AS avg_salary,
       coalesce(CAST(round_even(median_salary * 100.0, 0) / 100.0 AS VARCHAR), 'N/A') AS median_salary
FROM latest
