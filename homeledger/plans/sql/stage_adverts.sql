-- uses: run_stamp
SELECT property_code::VARCHAR AS property_code, price, operation, size, rooms, municipality,
       latitude, longitude, description, drop_date, _dlt_parent_id, _dlt_list_idx, _dlt_id,
       run_stamp.*
FROM adverts, run_stamp
