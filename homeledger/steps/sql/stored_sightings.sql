-- uses: winning_sightings
SELECT * FROM winning_sightings
