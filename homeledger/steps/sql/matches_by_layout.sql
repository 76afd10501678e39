-- uses: rule_matches
SELECT size AS first_size, rooms AS first_rooms, bathrooms AS first_bathrooms, m.*
FROM rule_matches m JOIN snapshots ON property_code = first_duplicate AND live
ORDER BY ALL NULLS FIRST
