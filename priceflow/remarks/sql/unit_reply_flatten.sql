WITH replies AS (
    SELECT page_id, try_cast(unit_reply AS JSON) AS reply FROM landed_pages WHERE unit_reply IS NOT NULL
), stated AS (
    SELECT page_id, 'default' AS entry, '' AS commodity,
        if(json_type(reply, 'commodities') = 'OBJECT', reply -> 'default', NULL) AS units
    FROM replies
    UNION ALL
    SELECT page_id, 'commodity', member.key, arg_max(member.value, member.id)
    FROM replies, json_each(reply -> 'commodities') member GROUP BY page_id, member.key
), judged AS (
    SELECT *, bool_and((json_type(units, 'weight') = 'VARCHAR' AND json_type(units, 'price') = 'VARCHAR') IS TRUE)
        OVER (PARTITION BY page_id) AS sound
    FROM stated
)
SELECT page_id, entry, commodity, units ->> 'weight' AS weight, units ->> 'price' AS price FROM judged WHERE sound
UNION ALL
SELECT DISTINCT page_id, 'rejected', '', NULL, NULL FROM judged WHERE NOT sound
