-- uses: snapshots, hidden_members, group_representatives
SELECT s.*,
       coalesce(now.duplicate_group_id, '-') AS duplicate_group_id,
       coalesce(now.live_listings, 1) AS live_listings,
       coalesce(ever.all_time_listings, 1) AS all_time_listings
FROM snapshots s
ANTI JOIN hidden_members USING (property_code)
LEFT JOIN group_representatives now ON now.live_top_code = s.property_code
LEFT JOIN group_representatives ever ON ever.top_code = now.live_top_code
WHERE s.live AND (s.property_code IS NOT NULL OR NOT EXISTS (FROM hidden_members))
