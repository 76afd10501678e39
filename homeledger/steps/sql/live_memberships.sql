-- uses: membership_status
SELECT * EXCLUDE (dbt_loaded_at_utc, dbt_job_id)
FROM membership_status
WHERE advert_live AND duplicate_group_id IS NOT NULL
