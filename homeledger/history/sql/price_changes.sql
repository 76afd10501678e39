-- uses: snapshots
WITH priced AS (
    SELECT * FROM snapshots WHERE price > 1
)
SELECT n.property_code, n.dlt_scrape_date, o.dlt_scrape_date AS previous_date,
       o.price AS old_price, n.price AS new_price,
       100 * (n.price - o.price) / o.price AS change_percent,
       row_number() OVER (PARTITION BY n.property_code ORDER BY n.scrape_no) AS change_no,
       (n.price_drop_value = o.price - n.price) IS TRUE AS advertised
FROM priced n
ASOF JOIN priced o ON n.property_code = o.property_code AND n.scrape_no > o.scrape_no
WHERE n.price <> o.price
