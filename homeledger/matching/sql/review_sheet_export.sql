-- uses: queued_pairs
WITH shown AS (
    SELECT property_code, size, rooms, bathrooms,
           nullif(array_to_string(regexp_extract_all(description, '[^ \t\r\n]+'), ' '), '') AS line,
           'https://example.invalid/listing/' || property_code || '/' AS link
    FROM snapshots
    WHERE live
)
SELECT row_number() OVER (
           ORDER BY a.size NULLS FIRST, a.rooms NULLS FIRST, a.bathrooms NULLS FIRST,
                    first_duplicate, second_duplicate
       ) AS sheet_row,
       first_duplicate, second_duplicate, price, distance_km,
       a.size AS first_size, b.size AS second_size, a.rooms AS first_rooms, b.rooms AS second_rooms,
       a.bathrooms AS first_bathrooms, b.bathrooms AS second_bathrooms,
       a.line AS first_description, b.line AS second_description,
       a.link AS first_link, b.link AS second_link
FROM matches_anywhere
SEMI JOIN queued_pairs USING (first_duplicate, second_duplicate)
JOIN shown a ON a.property_code = first_duplicate
JOIN shown b ON b.property_code = second_duplicate
WHERE live
