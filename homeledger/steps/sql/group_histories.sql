-- uses: membership_status
SELECT duplicate_group_id, count(*) AS group_rows, min(first_scrape_date) AS group_first_date,
       count(first_scrape_date) = count(*) AS all_scraped, NOT bool_or(advert_live) AS none_live
FROM membership_status
WHERE duplicate_group_id IS NOT NULL
GROUP BY ALL
