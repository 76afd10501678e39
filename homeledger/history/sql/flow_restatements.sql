-- uses: daily_market_flow
WITH past AS (
    SELECT * FROM snapshots QUALIFY dlt_scrape_date <= max(dlt_scrape_date) OVER () - 7
), seats AS (
    SELECT property_code, duplicate_group_id, first_no, last_no,
           first_no > 1 AS arrived, last_no < (SELECT max(scrape_no) FROM past) AS departed
    FROM (
        SELECT property_code, min(scrape_no) AS first_no, max(scrape_no) AS last_no
        FROM past WHERE property_code IS NOT NULL GROUP BY ALL
    ) FULL JOIN duplicate_memberships USING (property_code)
), judged AS (
    SELECT *,
           if(duplicate_group_id IS NULL, arrived,
              bool_and(arrived IS TRUE) OVER g AND first_no = min(first_no) OVER g) AS added,
           if(duplicate_group_id IS NULL, departed,
              bool_and(departed IS TRUE) OVER g AND last_no = min(first_no) OVER g) AS removed,
           if(duplicate_group_id IS NULL, 1, count(*) OVER g) AS weight
    FROM seats
    WINDOW g AS (PARTITION BY duplicate_group_id)
), both_reports AS (
    SELECT dlt_scrape_date,
           (SELECT count(DISTINCT (property_code, duplicate_group_id)) FROM judged
            WHERE added AND first_no = scrape_no) AS added_then,
           (SELECT coalesce(sum(weight), 0)::BIGINT FROM judged
            WHERE removed AND last_no = scrape_no) AS removed_then,
           properties_added AS added_now, properties_removed AS removed_now
    FROM (SELECT DISTINCT dlt_scrape_date, scrape_no FROM past)
    JOIN daily_market_flow USING (dlt_scrape_date)
)
SELECT *, (added_then, removed_then) <> (added_now, removed_now) AS restated FROM both_reports
