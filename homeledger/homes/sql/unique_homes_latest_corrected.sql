-- uses: adverts_by_home
SELECT property_code, coalesce(duplicate_group_id, '-') AS duplicate_group_id,
       count(*) OVER (PARTITION BY home_id) AS live_listings,
       greatest(1, (SELECT count(*) FROM members WHERE duplicate_group_id = a.duplicate_group_id))
           AS all_time_listings,
       price, size, rooms, bathrooms, municipality
FROM adverts_by_home a
WHERE live
QUALIFY property_code = max(property_code) OVER (PARTITION BY home_id)
