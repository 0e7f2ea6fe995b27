WITH listed(category, si, entry, factor) AS (VALUES
    ('area', 'm2', 'm2', 1::DOUBLE), ('area', 'm2', 'acre', 0.0002471053815),
    ('days', 'mo', 'mo', 1), ('days', 'mo', 'yr', 12),
    ('energy', 'kWh', 'kWh', 1), ('energy', 'kWh', 'MWh', 0.001), ('energy', 'kWh', 'MMBtu', 3412.14),
    ('mass', 'kg', 'kg', 1), ('mass', 'kg', 'tonne', 0.001), ('mass', 'kg', 'g', 1000),
    ('mass', 'kg', 'oz t', 0.0311035), ('mass', 'kg', 'ton (US)', 0.0011023113109244),
    ('mass', 'kg', 'lb', 2.20462), ('mass', 'kg', 'candy', 0.003937007),
    ('volume', 'L', 'L', 1), ('volume', 'L', 'm3', 0.001), ('volume', 'L', '% vol/hl', 0.01),
    ('volume', 'L', 'kL', 0.001), ('volume', 'L', 'gal', 3.78541), ('volume', 'L', 'bbl', 0.0062898108),
    ('unit', NULL, 'dozen', 1), ('unit', NULL, 'gj', 1), ('unit', NULL, '1000 cans', 1), ('unit', NULL, '%', 1),
    ('unit', NULL, '1000 board feet', 1)
)
SELECT unit_id, unit_code, exact.category AS rate_category,
    if(exact.category = 'unit', unit_code, exact.si) AS si_unit, exact.factor,
    if(loose.category = 'unit', unit_code, loose.si) AS loose_si_unit, loose.factor AS loose_factor
FROM units LEFT JOIN listed exact ON exact.entry = lower(unit_code)
LEFT JOIN listed loose ON lower(loose.entry) = lower(unit_code)
