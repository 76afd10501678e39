-- uses: adverts_by_home
SELECT home_id, count(*) AS live_adverts, count(DISTINCT agency) AS agencies,
       min(price) FILTER (price > 1) AS min_price, max(price) FILTER (price > 1) AS max_price,
       first(property_code ORDER BY price, property_code) FILTER (price > 1) AS cheapest_code,
       median(size) FILTER (size > 0) AS size,
       first(rooms ORDER BY votes DESC, rooms) AS rooms,
       first(description ORDER BY length(description) DESC NULLS LAST, property_code) AS description
FROM (
    SELECT *, count(rooms) OVER (PARTITION BY home_id, rooms) AS votes
    FROM adverts_by_home
    WHERE live
)
GROUP BY home_id
