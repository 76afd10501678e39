-- uses: matches_anywhere
SELECT * EXCLUDE (in_range) FROM matches_anywhere WHERE in_range
