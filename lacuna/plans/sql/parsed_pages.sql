SELECT *, replace(short_name || '___' || version_id, '.', '_') AS collection_id,
    JSON_LIST(body, '$.feed.entry') AS entries
FROM granule_pages
