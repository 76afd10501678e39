-- uses: daily_matches
SELECT first_duplicate, second_duplicate FROM daily_matches WHERE live
