-- uses: unit_lookup
SELECT l.unit_id AS input_unit_id, factor, min(u.unit_id) AS unit_id
FROM unit_lookup l JOIN units u ON lower(u.unit_code) = lower(si_unit) GROUP BY ALL
