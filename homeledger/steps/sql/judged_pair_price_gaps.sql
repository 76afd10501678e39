-- uses: judged_pairs
SELECT first_duplicate, second_duplicate, price_differential FROM judged_pairs
