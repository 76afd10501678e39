"""Schemas of the landed tables, with columns in the order the loader writes them."""

# One row per advert per fetched page. Names such as a__b are flattened nested fields.
ADVERTS = {
    "property_code": "bigint",
    "thumbnail": "string",
    "external_reference": "string",
    "num_photos": "bigint",
    "price": "double",
    "property_type": "string",
    "operation": "string",
    "size": "double",
    "rooms": "bigint",
    "bathrooms": "bigint",
    "address": "string",
    "province": "string",
    "municipality": "string",
    "country": "string",
    "location_id": "string",
    "latitude": "double",
    "longitude": "double",
    "show_address": "boolean",
    "url": "string",
    "description": "string",
    "has_video": "boolean",
    "status": "string",
    "new_development": "boolean",
    "favourite": "boolean",
    "new_property": "boolean",
    "contact_info__commercial_name": "string",
    "contact_info__phone1__phone_number": "string",
    "contact_info__phone1__formatted_phone": "string",
    "contact_info__phone1__prefix": "string",
    "contact_info__phone1__phone_number_for_mobile_dialing": "string",
    "contact_info__phone1__national_number": "string",
    "contact_info__contact_name": "string",
    "contact_info__user_type": "string",
    "contact_info__agency_logo": "string",
    "contact_info__contact_method": "string",
    "contact_info__microsite_short_name": "string",
    "price_by_area": "double",
    "detailed_type__typology": "string",
    "detailed_type__sub_typology": "string",
    "suggested_texts__subtitle": "string",
    "suggested_texts__title": "string",
    "has_plan": "boolean",
    "has3_d_tour": "boolean",
    "has360": "boolean",
    "has_staging": "boolean",
    "urgent_visual_highlight": "boolean",
    "visual_highlight": "boolean",
    "top_highlight": "boolean",
    "super_top_highlight": "boolean",
    "preference_highlight": "boolean",
    "top_new_development": "boolean",
    "features__has_terrace": "boolean",
    "features__has_air_conditioning": "boolean",
    "features__has_box_room": "boolean",
    "features__has_garden": "boolean",
    "highlight__group_description": "string",
    "features__has_swimming_pool": "boolean",
    "price_drop_value": "double",
    "drop_date": "timestamp",
    "price_drop_percentage": "double",
    "parking_space__has_parking_space": "boolean",
    "parking_space__is_parking_space_included_in_price": "boolean",
    "floor": "string",
    "has_lift": "boolean",
    "contact_info__phone1__international_prefix": "string",
    "highlight_comment": "string",
    "top_plus": "boolean",
    "_dlt_parent_id": "string",
    "_dlt_list_idx": "bigint",
    "_dlt_id": "string",
}

# Maps each amenity name to its boolean advert column.
AMENITIES = {
    name.removeprefix("features__has_"): name
    for name in ADVERTS
    if name.startswith("features__")
}

# One row per fetched page, search and load.
RESULT_PAGES = {
    "total": "bigint",
    "total_pages": "bigint",
    "actual_page": "bigint",
    "items_per_page": "bigint",
    "num_paginations": "bigint",
    "filter__location_name": "string",
    "alert_name": "string",
    "total_applied_filters": "bigint",
    "lower_range_position": "bigint",
    "upper_range_position": "bigint",
    "paginable": "boolean",
    "_dlt_load_id": "string",
    "_dlt_id": "string",
}

# Each row records a finished load; status 0 means complete.
LOADS = {
    "load_id": "string",
    "schema_name": "string",
    "status": "bigint",
    "inserted_at": "timestamp",
    "schema_version_hash": "string",
}

# Each row assigns an advert to a duplicate group (adverts for the same home).
MEMBERSHIPS = {
    "property_code": "bigint",
    "duplicate_group_id": "bigint",
    "_dlt_load_id": "string",
    "_dlt_id": "string",
}

# Each row labels a pair of adverts as a non-match (different homes).
DISTINCT_VERDICTS = {
    "property_code_1": "bigint",
    "property_code_2": "bigint",
    "_dlt_load_id": "string",
    "_dlt_id": "string",
}

# One row per delivery of a refresh request message; data is Base64-encoded.
REFRESH_MESSAGES = {
    "message_id": "string",
    "publish_time": "timestamp",
    "data": "string",
}

# One row per unique home per weekly stock report snapshot, from before raw scrapes were retained.
STOCK_ARCHIVE = {
    "property_code": "bigint",
    "scraped_at": "timestamp",
    "municipality": "string",
    "operation": "string",
    "price": "double",
}

SCHEMAS = {
    "adverts": ADVERTS,
    "result_pages": RESULT_PAGES,
    "loads": LOADS,
    "reviewed_duplicates": MEMBERSHIPS,
    "additional_duplicates": MEMBERSHIPS,
    "reviewed_distinct": DISTINCT_VERDICTS,
    "refresh_messages": REFRESH_MESSAGES,
    "stock_archive": STOCK_ARCHIVE,
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
