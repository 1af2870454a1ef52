WITH RECURSIVE members AS (SELECT DISTINCT user_id, day, item_id FROM $complete_events WHERE action = 'buy'),
subsets AS (
    SELECT user_id, day, [item_id] AS item_ids FROM members
    UNION ALL
    SELECT user_id, day, list_append(item_ids, item_id) FROM subsets JOIN members USING (user_id, day)
    WHERE item_id > item_ids[-1] AND len(item_ids) < 4
)
SELECT item_ids, count(*) AS basket_count, count(*) / (SELECT count(DISTINCT (user_id, day)) FROM members) AS support
FROM subsets
WHERE len(item_ids) >= 2
GROUP BY item_ids
HAVING count(*) >= 3
