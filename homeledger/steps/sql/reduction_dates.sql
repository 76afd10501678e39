SELECT _dlt_id, make_timestamp(epoch_us(drop_date))::DATE AS drop_day FROM adverts
