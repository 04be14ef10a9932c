-- Thread children that are present, not deleted and not dead (a missing flag is false).
WITH first_hit AS (SELECT DISTINCT search_id, story_id FROM hn_search_hits WHERE rank = 0),
     kids AS (SELECT f.search_id, unnest(i.kids) AS item_id, unnest(range(0, len(i.kids))) AS kid_pos
              FROM first_hit f JOIN hn_items i ON i.id = f.story_id)
SELECT k.search_id, CAST(k.kid_pos AS INTEGER) AS kid_pos, k.item_id
FROM kids k JOIN hn_items c ON c.id = k.item_id
WHERE c.text IS NOT NULL AND NOT coalesce(c.deleted, false) AND NOT coalesce(c.dead, false)
