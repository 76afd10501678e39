"""Descriptions of the warehouse's tables and columns, shown to analysts in the catalog."""

TABLE_DESCRIPTIONS = {
    "daily_snapshots": "Every advert on every scrape date, as that day's latest load saw it",
    "verified_distinct_pairs": "Uploaded verdicts that two adverts show different homes",
    "membership_status": "Uploaded memberships of adverts in homes, with each advert's dates",
    "duplicate_review_queue": "Live pairs that look like one home and still await a verdict",
    "unique_homes_daily": "Each scrape date's stock, with one advert standing for each group",
    "unique_homes_latest": "The stock on the last scrape date, with each home's advert counts",
    "homes_added": "First sightings by which a home came to the market",
    "homes_removed": "Last sightings by which a home left the market",
    "daily_market_flow": "How many homes came and left on each scrape date",
}

COLUMN_DESCRIPTIONS = {
    # Identifiers
    "property_code": "The portal's number for one advert, as text; a home may have several",
    "external_reference": "The seller's own name or number for the home",
    "url": "Where the portal shows the advert",
    # Price
    "operation": "Whether the home is for sale or for rent",
    "price": "What the seller asks, per month for a rental; 0 and 1 mean on request",
    "price_by_area": "The asking price divided by the size, rounded",
    "price_drop_value": "How much cheaper the portal says that the home has become",
    "price_drop_percentage": "That reduction in percent of the earlier price",
    "drop_date": "When that reduction is said to have happened",
    # Home
    "size": "Floor space in square metres",
    "rooms": "How many bedrooms there are; 0 for a studio",
    "bathrooms": "How many bathrooms there are",
    "property_type": "The kind of home, such as flat or chalet",
    "detailed_type__typology": "The home's broad class in the portal's finer scheme",
    "detailed_type__sub_typology": "Its subclass in that scheme, if it has one",
    "status": "The condition that the home is in",
    "floor": "Which storey it is on, as the portal spells it",
    "new_development": "True if it is newly built",
    # Features
    "features__has_terrace": "True if a terrace is advertised",
    "features__has_air_conditioning": "True if air conditioning is advertised",
    "features__has_box_room": "True if a storage room is advertised",
    "features__has_garden": "True if a garden is advertised",
    "features__has_swimming_pool": "True if a pool is advertised",
    "has_lift": "True if a lift serves the building",
    "parking_space__has_parking_space": "True if parking comes with the home",
    "parking_space__is_parking_space_included_in_price": "True if that parking costs nothing more",
    # Location
    "country": "The country that the home lies in",
    "province": "The province that the home lies in",
    "municipality": "The town that the home lies in, spelt as scraped",
    "location_id": "The portal's key for the district",
    "address": "As much of the street address as the seller reveals",
    "latitude": "Degrees north, as scraped and not checked",
    "longitude": "Degrees east, as scraped and not checked",
    "show_address": "False if the portal blurs the position",
    # Text and media
    "description": "The seller's free text, markup and all",
    "suggested_texts__title": "The headline that the portal composes",
    "suggested_texts__subtitle": "The line that the portal puts under it",
    "thumbnail": "Where the preview picture is kept",
    "num_photos": "How many pictures the advert has",
    "has_video": "True if the advert has a film",
    "has_plan": "True if the advert has a drawing of the layout",
    "has3_d_tour": "True if the advert has a walk-through in three dimensions",
    "has360": "True if the advert has all-round pictures",
    "has_staging": "True if the pictures show virtual furniture",
    # Seller
    "contact_info__microsite_short_name": "The agency's key; null for a private seller",
    "contact_info__commercial_name": "The name that the agency trades under",
    "contact_info__contact_name": "Whom to ask for",
    "contact_info__user_type": "Whether the seller is private or a professional",
    "contact_info__agency_logo": "Where the agency's logo is kept",
    "contact_info__contact_method": "How the seller wants to be reached",
    "contact_info__phone1__phone_number": "The seller's main phone, as bare digits",
    "contact_info__phone1__formatted_phone": "That phone, laid out for reading",
    "contact_info__phone1__prefix": "That phone's country code",
    "contact_info__phone1__international_prefix": "What to dial before it from abroad",
    "contact_info__phone1__phone_number_for_mobile_dialing": "That phone as a mobile dials it",
    "contact_info__phone1__national_number": "True if that phone is in the portal's country",
    # Promotion
    "new_property": "True while the portal badges the advert as new",
    "favourite": "True if the scraping account had bookmarked the advert",
    "visual_highlight": "True if the seller paid for a frame around the advert",
    "urgent_visual_highlight": "True if the seller paid for an urgent badge",
    "top_highlight": "True if the seller paid for a high place in searches",
    "super_top_highlight": "True if the seller paid for the highest place in searches",
    "top_plus": "True if the seller bought the extended package; null before it existed",
    "preference_highlight": "True if the seller paid for precedence over like adverts",
    "top_new_development": "True if the advert is a promoted building project",
    "highlight__group_description": "The name of the promotion that was bought",
    "highlight_comment": "The slogan shown with the promotion; null before it existed",
    # Lineage
    "dlt_scrape_date": "The UTC date of the load that saw the advert",
    "_dlt_parent_id": "The result page that the advert was on",
    "_dlt_list_idx": "Its place on that page, from 0",
    "_dlt_load_id": "The upload that brought the row",
    "_dlt_id": "The id that the landed row was given",
    # Verdicts
    "ID": "SHA-256 of the row's two ids joined by an underscore; repeated uploads share it",
    "property_code_1": "One of the two adverts, in the order they were uploaded",
    "property_code_2": "The advert that was found to show another home",
    "duplicate_property_code": "The advert that is a member of the group",
    "duplicate_group_id": "The group of adverts that show one home",
    "advert_live": "True if the member is on the last scrape date",
    "first_scrape_date": "When the member was first seen; null if never",
    "latest_scrape_date": "When the member was last seen; null if never",
    "first_duplicate": "The pair's lesser advert code, compared as text",
    "second_duplicate": "The pair's greater advert code, compared as text",
    "first_duplicate_group_id": "A group that the lesser code is already in, if any",
    "second_duplicate_group_id": "A group that the greater code is already in, if any",
    # Reports
    "live_listings": "How many of the home's membership rows are of live adverts",
    "all_time_listings": "How many membership rows the home has",
    "duplicate_adverts_added_count": "How many membership rows the new home has; 0 if ungrouped",
    "lookup_link": "Where to look the advert up",
    "properties_added": "How many rows homes_added has for the date",
    "properties_removed": "How many rows homes_removed has for the date",
    # Audit
    "dbt_loaded_at_utc": "When the run that wrote the row began, in UTC",
    "dbt_job_id": "The id of that run",
}
