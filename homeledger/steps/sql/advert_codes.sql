SELECT _dlt_id, property_code::VARCHAR AS property_code FROM adverts
