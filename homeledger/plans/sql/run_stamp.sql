SELECT TIMESTAMP '2024-02-01 00:00:00' AS dbt_loaded_at_utc, 'test-run' AS dbt_job_id
