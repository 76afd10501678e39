"""Deduplication of raw advert rows into one snapshot per advert and scrape date.

An advert row has no scrape date. It is joined to its result page, and the page to its load, whose
timestamp gives the date. A dated row is a *sighting*; the one kept for a day is the *snapshot*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, ROW_ID, UPLOAD_ID
from homeledger.operators.ranking import keep_one_per_key


def get_page_loads(pages: DataFrame) -> DataFrame:
    """Select each page's id, aliased to the adverts' join key, and load id. Keeps duplicates."""
    return pages.select(F.col(ROW_ID).alias(PARENT_ID), F.col(UPLOAD_ID).alias(LOAD_ID))


def join_page_dates(pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Join pages to loads that have a date, returning one row per page, load and date."""
    dated_pages = get_page_loads(pages).join(loads.dropna(subset=DATE), LOAD_ID)
    return dated_pages.select(PARENT_ID, DATE, LOAD_ID).distinct()


def date_adverts(adverts: DataFrame, dated_pages: DataFrame) -> DataFrame:
    """Return sightings: the advert rows that match a dated page, with their date and load id."""
    return adverts.join(dated_pages, PARENT_ID).selectExpr(
        *adverts.columns, DATE, LOAD_ID
    )


def undated_adverts(adverts: DataFrame, dated_pages: DataFrame) -> DataFrame:
    """Return the advert rows whose page or load is missing, or whose load has no timestamp."""
    return adverts.join(dated_pages, PARENT_ID, "left_anti").selectExpr(
        *adverts.columns
    )


def latest_load_order() -> list[Column]:
    """Order by latest load first, breaking ties on row id so that reruns are deterministic."""
    return [F.desc(LOAD_ID), F.asc(ROW_ID)]


def keep_winners(sightings: DataFrame) -> DataFrame:
    """Keep the latest sighting per code and date. Null codes are treated as one advert."""
    return keep_one_per_key(sightings, [CODE, DATE], latest_load_order())
