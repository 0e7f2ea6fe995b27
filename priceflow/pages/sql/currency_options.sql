WITH lists AS (
    SELECT page_id, regexp_extract_all(regexp_extract(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
        '(?s)(?i:<select[^>]*\sname)=(?:"C1"|''C1''|C1\b)[^>]*>(.*?)(?i:</select>)', 1
    ), '(?i)<option[^>]*>[^<]*') AS options
    FROM landed_pages WHERE page_kind = 'currency'
), options AS (
    SELECT page_id, unnest(options) AS markup, generate_subscripts(options, 1) AS pos,
        trim(regexp_extract(markup, '(?i)\svalue=("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS currency_code,
        regexp_extract(markup, '(?s)>(.*)', 1) AS written, $decoded(written) AS shown
    FROM lists
)
SELECT page_id, currency_code, arg_min($trim(shown), pos) AS currency_name
FROM options WHERE currency_code <> '' GROUP BY ALL
