-- uses: queued_pairs, run_stamp
SELECT * FROM queued_pairs, run_stamp
