"""Column names shared across jobs."""

CODE = "property_code"
DATE = "dlt_scrape_date"
GROUP = "duplicate_group_id"
AGENCY = "contact_info__microsite_short_name"
PHONE = "contact_info__phone1__phone_number"
POSITION = ("latitude", "longitude")

# Lineage columns written by the loader: row id, parent page id, and load or upload id.
ROW_ID = "_dlt_id"
PARENT_ID = "_dlt_parent_id"
UPLOAD_ID = "_dlt_load_id"
LOAD_ID = "load_id"

# A pair of adverts, ordered with the smaller code first.
FIRST = "first_duplicate"
SECOND = "second_duplicate"
PAIR = (FIRST, SECOND)

# Audit columns added to every published table.
RUN_TIME = "dbt_loaded_at_utc"
RUN_ID = "dbt_job_id"
