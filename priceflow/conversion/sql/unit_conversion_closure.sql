WITH RECURSIVE walk(unit_id, reached, hops, per_root, sound) AS (
    SELECT unit_id, unit_id, 0, 1::DOUBLE, true FROM units
    UNION ALL
    SELECT w.unit_id, u.base_unit_id, hops + 1, per_root * u.conversion_factor,
        (u.conversion_factor > 0 AND isfinite(u.conversion_factor)
            AND u.base_unit_id IN (SELECT unit_id FROM units)) IS TRUE
    FROM walk w JOIN units u ON u.unit_id = reached
    WHERE sound AND u.base_unit_id IS NOT NULL AND hops <= (SELECT count(*) FROM units)
), ends AS (
    SELECT *, CASE WHEN NOT sound THEN 'broken' WHEN hops > (SELECT count(*) FROM units) THEN 'cycle'
        ELSE 'ok' END AS status
    FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY unit_id)
)
SELECT unit_id, status, if(status = 'ok', reached, NULL) AS root_unit_id, if(status = 'ok', hops, NULL) AS hops,
    if(status = 'ok', per_root, NULL) AS per_root
FROM ends
