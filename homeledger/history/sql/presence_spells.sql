-- uses: snapshots
WITH steps AS (
    SELECT property_code, dlt_scrape_date,
           scrape_no - lag(scrape_no) OVER (PARTITION BY property_code ORDER BY scrape_no) - 1
               AS missed
    FROM snapshots
    WHERE property_code IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (missed IS DISTINCT FROM 0)
                  OVER (PARTITION BY property_code ORDER BY dlt_scrape_date) AS spell_no
    FROM steps
)
SELECT property_code, spell_no, min(dlt_scrape_date) AS start_date,
       max(dlt_scrape_date) AS end_date, count(*) AS dates_seen,
       nullif(max(missed), 0) AS dates_missed_before
FROM numbered
GROUP BY ALL
