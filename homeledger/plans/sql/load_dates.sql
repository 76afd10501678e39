SELECT DISTINCT load_id, make_timestamp(epoch_us(inserted_at))::DATE AS dlt_scrape_date
FROM loads
WHERE inserted_at IS NOT NULL
