"""Staging layer: rename and cast each source's columns. Nothing is filtered or cleaned here."""

from pyspark.sql import DataFrame

from homeledger.columns import CODE, DATE, GROUP, ROW_ID, UPLOAD_ID
from homeledger.functions.adverts import code_to_string, surrogate_key
from homeledger.functions.dates import utc_date


def _stage_adverts(raw: DataFrame) -> DataFrame:
    return raw.withColumn(CODE, code_to_string(CODE))


def _loads(raw: DataFrame) -> DataFrame:
    scrape_date = utc_date("inserted_at").alias(DATE)
    return raw.select(
        "load_id", "schema_name", "status", scrape_date, "schema_version_hash"
    )


def _stage_verdicts(raw: DataFrame, first_key: str, second_key: str) -> DataFrame:
    """Stage verdicts without exact duplicates. A re-uploaded one has a new row id and is kept."""
    return raw.distinct().select(
        surrogate_key(first_key, second_key).alias("ID"),
        code_to_string(first_key).alias(first_key),
        code_to_string(second_key).alias(second_key),
        UPLOAD_ID,
        ROW_ID,
    )


def _stage_memberships(raw: DataFrame) -> DataFrame:
    return _stage_verdicts(raw, CODE, GROUP)


def _stage_distinct_pairs(raw: DataFrame) -> DataFrame:
    return _stage_verdicts(raw, "property_code_1", "property_code_2")


_STAGING_TRANSFORMS = {
    "adverts": _stage_adverts,
    "result_pages": lambda raw: raw,
    "loads": _loads,
    "reviewed_duplicates": _stage_memberships,
    "additional_duplicates": _stage_memberships,
    "reviewed_distinct": _stage_distinct_pairs,
}

STAGED_SOURCES = tuple(_STAGING_TRANSFORMS)
MEMBERSHIP_FEEDS = ("reviewed_duplicates", "additional_duplicates")
VERDICT_FEEDS = (*MEMBERSHIP_FEEDS, "reviewed_distinct")


def stage_source(source: str, raw: DataFrame) -> DataFrame:
    """Apply the named source's staging transform to ``raw``."""
    return _STAGING_TRANSFORMS[source](raw)
