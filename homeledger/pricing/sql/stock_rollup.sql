-- uses: latest_stock_rows
SELECT depth,
       if(depth >= 1, operation, NULL) AS operation,
       if(depth >= 2, province, NULL) AS province,
       if(depth >= 3, municipality, NULL) AS municipality,
       if(depth >= 4, property_type, NULL) AS property_type,
       count(*) AS homes, sum(live_listings)::BIGINT AS live_listings,
       avg(price) FILTER (price > 1 AND depth > 0) AS mean_price,
       avg(size) FILTER (size > 0) AS mean_size
FROM latest_stock_rows, range(5) depths(depth)
GROUP BY 1, 2, 3, 4, 5
