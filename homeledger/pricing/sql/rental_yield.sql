-- uses: home_snapshots
SELECT municipality, rooms,
       count(*) FILTER (operation = 'sale') AS sale_homes,
       count(*) FILTER (operation = 'rent') AS rent_homes,
       median(price_by_area) FILTER (operation = 'sale') AS sale_median,
       median(price_by_area) FILTER (operation = 'rent') AS rent_median,
       1200 * rent_median / sale_median AS gross_yield_percent
FROM (
    SELECT DISTINCT ON (property_code) * FROM home_snapshots ORDER BY property_code, scrape_no DESC
)
WHERE price_by_area > 0 AND municipality IS NOT NULL AND rooms IS NOT NULL
GROUP BY municipality, rooms
HAVING sale_homes >= 3 AND rent_homes >= 3
