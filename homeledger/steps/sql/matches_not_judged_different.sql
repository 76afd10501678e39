-- uses: rule_matches, different_home_pairs
SELECT * FROM rule_matches EXCEPT SELECT * FROM different_home_pairs
