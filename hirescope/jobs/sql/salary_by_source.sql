-- Mean and median salary per source from the latest snapshots, rounded to cents (halves to even).
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM metric_history),
     latest AS (SELECT source,
                       arg_max(avg_salary, collected_at) FILTER (WHERE avg_salary IS NOT NULL) AS avg_salary,
                       arg_max(median_salary, collected_at) FILTER (WHERE median_salary IS NOT NULL) AS median_salary
                FROM metric_history, bound WHERE collected_at >= bound.start GROUP BY source)
SELECT source, metric, value FROM (
    SELECT source, 'avg_salary' AS metric, round_even(avg_salary * 100.0, 0) / 100.0 AS value FROM latest WHERE avg_salary IS NOT NULL
    UNION ALL
    SELECT source, 'median_salary' AS metric, round_even(median_salary * 100.0, 0) / 100.0 AS value FROM latest WHERE avg_salary IS NOT NULL)
ORDER BY source, metric
