-- Salary text from the first minValue number of a page and the next maxValue number after it.
SELECT page_seq,
       CASE WHEN regexp_matches(html, '(?s)minValue"?:\s*(\d+(?:\.\d+)?).*?maxValue"?:\s*(\d+(?:\.\d+)?)')
            THEN '$' || regexp_extract(html, '(?s)minValue"?:\s*(\d+(?:\.\d+)?).*?maxValue"?:\s*(\d+(?:\.\d+)?)', 1)
                 || ' - $' || regexp_extract(html, '(?s)minValue"?:\s*(\d+(?:\.\d+)?).*?maxValue"?:\s*(\d+(?:\.\d+)?)', 2)
            ELSE '' END AS salary
FROM listing_pages
