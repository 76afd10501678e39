SELECT _dlt_id, coalesce(contact_info__microsite_short_name, '-') AS agency FROM adverts
