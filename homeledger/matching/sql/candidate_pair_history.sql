-- uses: daily_matches, pair_verdicts
SELECT first_duplicate, second_duplicate,
       min(dlt_scrape_date) AS first_date, max(dlt_scrape_date) AS last_date,
       count(*) AS dates_matched, coalesce(verdict, 'open') AS verdict
FROM daily_matches LEFT JOIN pair_verdicts USING (first_duplicate, second_duplicate)
GROUP BY ALL
