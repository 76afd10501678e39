SELECT _dlt_id, 'https://example.invalid/listing/' || property_code || '/' AS lookup_link
FROM adverts
