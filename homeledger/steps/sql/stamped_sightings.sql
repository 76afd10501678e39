-- uses: winning_sightings, run_stamp
SELECT * FROM winning_sightings, run_stamp
