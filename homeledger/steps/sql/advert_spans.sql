-- uses: advert_lifespans
SELECT property_code, first_date, last_date FROM advert_lifespans
