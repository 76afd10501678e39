-- uses: sightings
SELECT DISTINCT _dlt_id, rule, property_code::VARCHAR AS property_code
FROM (SELECT *, _dlt_id IN (SELECT _dlt_id FROM sightings) AS dated FROM adverts), LATERAL (VALUES
    ('no_code', property_code IS NOT NULL),
    ('bad_price', price > 1),
    ('bad_size', size > 0),
    ('bad_position',
     abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)),
    ('undated', dated)
) checks(rule, passed)
WHERE passed IS NOT TRUE
