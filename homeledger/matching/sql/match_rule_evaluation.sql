-- uses: last_snapshots, pair_verdicts
WITH labelled AS (
    SELECT verdict = 'same' AS same, a.agency <> b.agency AND a.located AND b.located AS eligible,
       abs(a.price - b.price) AS gap, greatest(a.price, b.price) AS top_price,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
    FROM pair_verdicts
    JOIN last_snapshots a ON a.property_code = first_duplicate
    JOIN last_snapshots b ON b.property_code = second_duplicate
    WHERE verdict <> 'conflict'
), tried AS (
    SELECT max_km, price_percent, same,
           (eligible AND distance_km < max_km AND 100 * gap <= price_percent * top_price) IS TRUE
               AS matched
    FROM unnest([0.25, 0.5, 1, 2]::DOUBLE[]) limits(max_km)
    CROSS JOIN unnest([0, 2, 5]::BIGINT[]) tolerances(price_percent)
    LEFT JOIN labelled ON true
)
SELECT max_km, price_percent,
       count(*) FILTER (matched AND same) AS true_positives,
       count(*) FILTER (matched AND NOT same) AS false_positives,
       count(*) FILTER (same AND NOT matched) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM tried
GROUP BY max_km, price_percent
