-- uses: membership_status
SELECT duplicate_group_id,
       max(duplicate_property_code) AS top_code,
       count(*) AS all_time_listings,
       max(duplicate_property_code) FILTER (advert_live) AS live_top_code,
       count(*) FILTER (advert_live) AS live_listings
FROM membership_status
GROUP BY ALL
