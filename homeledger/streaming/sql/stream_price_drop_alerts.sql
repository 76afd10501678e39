SELECT DISTINCT property_code::VARCHAR AS property_code, drop_date, price_drop_value,
       'https://example.invalid/listing/' || property_code || '/' AS lookup_link
FROM adverts
WHERE property_code IS NOT NULL AND drop_date IS NOT NULL AND price_drop_value > 0
