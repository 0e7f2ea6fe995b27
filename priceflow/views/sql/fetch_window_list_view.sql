SELECT source_id, source_name, web_config.start_date, web_config.end_date, web_config.base_url
FROM sources WHERE web_config IS NOT NULL
