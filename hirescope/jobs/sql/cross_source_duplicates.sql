-- Recent (company, title) keys listed under at least two sources. White space is Unicode white space.
WITH bound AS (SELECT date_trunc('day', max(collected_at)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS start FROM posting_history),
     keyed AS (SELECT DISTINCT
                      trim(regexp_replace(lower(company), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS company_key,
                      trim(regexp_replace(lower(title), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS title_key,
                      source, job_id
               FROM posting_history, bound WHERE collected_at >= bound.start)
SELECT company_key, title_key, list_sort(list_distinct(list(source))) AS sources,
       list_sort(list_distinct(list(job_id))) AS job_ids
FROM keyed
GROUP BY company_key, title_key
HAVING count(DISTINCT source) >= 2
