-- uses: queued_pairs
SELECT * FROM queued_pairs
