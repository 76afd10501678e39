-- uses: daily_matches, pair_verdicts
SELECT first_duplicate, second_duplicate, price, distance_km, coalesce(verdict, 'open') AS verdict
FROM daily_matches LEFT JOIN pair_verdicts USING (first_duplicate, second_duplicate)
WHERE live
