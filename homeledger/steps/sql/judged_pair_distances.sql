-- uses: judged_pairs
SELECT first_duplicate, second_duplicate, distance_km FROM judged_pairs
