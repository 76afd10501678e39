-- uses: scrape_dates, first_snapshots
WITH coded AS (
    SELECT * FROM snapshots WHERE property_code IS NOT NULL
), compared AS (
    SELECT coalesce(n.scrape_no, o.scrape_no + 1) AS scrape_no,
           coalesce(n.property_code, o.property_code) AS property_code,
           o.scrape_no IS NOT NULL AS was_there, n.scrape_no IS NOT NULL AS is_there,
           concat_ws(',',
               if(n.price IS DISTINCT FROM o.price, 'price', NULL),
               if(n.size IS DISTINCT FROM o.size, 'size', NULL),
               if(n.status IS DISTINCT FROM o.status, 'status', NULL),
               if(n.num_photos IS DISTINCT FROM o.num_photos, 'num_photos', NULL),
               if(n.description IS DISTINCT FROM o.description, 'description', NULL)) AS edits,
           o.price AS old_price, n.price AS new_price
    FROM coded n
    FULL JOIN coded o ON n.property_code = o.property_code AND n.scrape_no = o.scrape_no + 1
)
SELECT d.dlt_scrape_date, property_code,
       CASE WHEN NOT is_there THEN 'gone' WHEN was_there THEN 'changed'
            WHEN f.scrape_no = c.scrape_no THEN 'new' ELSE 'returned' END AS change,
       if(change = 'changed', edits, NULL) AS changed_columns, old_price, new_price
FROM compared c
JOIN scrape_dates d USING (scrape_no)
JOIN first_snapshots f USING (property_code)
WHERE c.scrape_no > 1 AND NOT (was_there AND is_there AND edits = '')
