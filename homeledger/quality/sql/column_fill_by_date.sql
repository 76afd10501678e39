-- uses: snapshots
WITH cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (load_id, agency, located, scrape_no, live))::VARCHAR
        FROM snapshots
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dlt_scrape_date))))
), counts AS (
    SELECT dlt_scrape_date::DATE AS dlt_scrape_date, column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL) AS null_count,
           count(*) FILTER (trim(cell, ' ') = '') AS blank_count
    FROM cells
    GROUP BY ALL
)
SELECT *, CASE sign(row_count - null_count) - lag(sign(row_count - null_count)) OVER by_date
              WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' END AS change
FROM counts
WINDOW by_date AS (PARTITION BY column_name ORDER BY dlt_scrape_date)
