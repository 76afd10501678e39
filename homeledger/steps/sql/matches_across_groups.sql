-- uses: rule_matches, same_home_pairs
SELECT * FROM rule_matches EXCEPT SELECT * FROM same_home_pairs
