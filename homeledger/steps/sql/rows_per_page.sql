SELECT _dlt_parent_id, count(*) AS advert_rows FROM adverts GROUP BY ALL
