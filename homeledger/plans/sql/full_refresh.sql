-- uses: daily_snapshots, verified_distinct_pairs, membership_status, duplicate_review_queue
-- uses: unique_homes_daily, unique_homes_latest, daily_market_flow
SELECT table_name, layer, 'success' AS status, row_count, dbt_job_id
FROM run_stamp, (VALUES
    ('daily_snapshots', 'curated', (SELECT count(*) FROM daily_snapshots)),
    ('verified_distinct_pairs', 'curated', (SELECT count(*) FROM verified_distinct_pairs)),
    ('membership_status', 'curated', (SELECT count(*) FROM membership_status)),
    ('duplicate_review_queue', 'curated', (SELECT count(*) FROM duplicate_review_queue)),
    ('unique_homes_daily', 'reporting', (SELECT count(*) FROM unique_homes_daily)),
    ('unique_homes_latest', 'reporting', (SELECT count(*) FROM unique_homes_latest)),
    ('homes_added', 'reporting', (SELECT count(*) FROM homes_added)),
    ('homes_removed', 'reporting', (SELECT count(*) FROM homes_removed)),
    ('daily_market_flow', 'reporting', (SELECT count(*) FROM daily_market_flow))
) built(table_name, layer, row_count)
