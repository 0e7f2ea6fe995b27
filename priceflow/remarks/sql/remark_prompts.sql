SELECT page_id,
    'Answer in JSON like {"default":{"weight":"","price":""},"commodities":{}} Input: "' || $trim(remarks) || '"'
    AS prompt
FROM landed_pages WHERE remarks IS NOT NULL
