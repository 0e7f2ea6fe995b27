-- A tag's nesting depth is a running count, and its table is the last one opened at that depth.
WITH pages AS (
    SELECT page_id, regexp_extract_all(html,
        '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[a-z/!](?:"[^"]*"|[^>])*>|(?:[^<]|<[^a-z/!])+'
    ) AS tokens
    FROM landed_pages
), tokens AS (
    SELECT page_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos,
        lower(regexp_extract(token, '^<(/?[A-Za-z0-9]+)', 1)) AS tag
    FROM pages
), nested AS (
    SELECT *, sum((tag = 'table')::INT - (tag = '/table')::INT) OVER page + (tag = '/table')::INT AS depth,
        sum((tag = 'table')::INT) OVER page - 1 AS opened
    FROM tokens WINDOW page AS (PARTITION BY page_id ORDER BY pos)
), owned AS (
    SELECT *, max(opened) FILTER (tag = 'table') OVER (PARTITION BY page_id, depth ORDER BY pos) AS table_ix
    FROM nested WHERE depth > 0
), placed AS (
    SELECT page_id, table_ix, pos, sum((tag = 'tr')::INT) OVER tbl - 1 AS row_ix,
        arg_max(tag IN ('td', 'th'), pos) FILTER (ltrim(tag, '/') IN ('td', 'th', 'tr')) OVER tbl AS in_cell,
        CASE WHEN in_cell THEN sum((tag IN ('td', 'th'))::INT) OVER tbl END AS cell_no,
        CASE WHEN NOT regexp_matches(token, '^<[A-Za-z/!]') THEN $decoded(token) END AS piece
    FROM owned WINDOW tbl AS (PARTITION BY page_id, table_ix ORDER BY pos)
), cells AS (
    SELECT page_id, table_ix, row_ix, cell_no,
        coalesce(string_agg(nullif($trim(piece), ''), ' ' ORDER BY pos), '') AS cell
    FROM placed WHERE row_ix >= 0 GROUP BY ALL
)
SELECT page_id, table_ix::INT AS table_ix, row_ix::INT AS row_ix,
    coalesce(list(cell ORDER BY cell_no) FILTER (cell_no IS NOT NULL), []) AS cells
FROM cells GROUP BY ALL
