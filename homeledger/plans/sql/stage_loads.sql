-- uses: run_stamp
SELECT load_id, schema_name, status, make_timestamp(epoch_us(inserted_at))::DATE AS dlt_scrape_date,
       schema_version_hash, run_stamp.*
FROM loads, run_stamp
