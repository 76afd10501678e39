-- uses: snapshots
WITH fenced AS (
    SELECT dlt_scrape_date, property_code, price_by_area,
           quantile_cont(price_by_area, 0.25) OVER local_market AS q1,
           quantile_cont(price_by_area, 0.75) OVER local_market AS q3
    FROM snapshots
    WHERE property_code IS NOT NULL
    WINDOW local_market AS (PARTITION BY municipality, operation)
)
SELECT *, if(price_by_area < q1, 'low', 'high') AS side
FROM fenced
WHERE price_by_area NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
