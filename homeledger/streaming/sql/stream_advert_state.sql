-- uses: advert_lifespans
SELECT property_code, first_date, last_date, dates_seen, last_price, live FROM advert_lifespans
