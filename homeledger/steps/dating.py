"""Intermediate steps that transform landed rows into daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, ROW_ID
from homeledger.functions.adverts import agency, code_to_string, listing_url
from homeledger.functions.dates import utc_date
from homeledger.operators.series import count_by_date, observed_dates
from homeledger.plans.market import Market, Source


def landed_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw advert rows with their declared columns."""
    return Market.open(spark, source).sources.read("adverts")


def advert_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed row's code as the string used in all comparisons."""
    return landed_adverts(spark, source).select(
        ROW_ID, code_to_string(CODE).alias(CODE)
    )


def advert_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed row's listing URL on the portal."""
    market = Market.open(spark, source)
    url = listing_url(prefix=market.url_prefix).alias("lookup_link")
    return market.staged("adverts").select(ROW_ID, url)


def advert_agencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed row's agency as used for matching; private sellers share one value."""
    return landed_adverts(spark, source).select(ROW_ID, agency())


def rows_per_page(spark: SparkSession, source: Source) -> DataFrame:
    """Count landed advert rows per page with a SQL query on the staging view."""
    Market.open(spark, source).publish_view("adverts")
    return spark.sql(
        f"SELECT {PARENT_ID}, count(*) AS advert_rows FROM stg_adverts GROUP BY ALL"
    )


def reduction_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each landed row's price drop timestamp to a UTC date, as is done for loads."""
    return landed_adverts(spark, source).select(
        ROW_ID, utc_date("drop_date").alias("drop_day")
    )


def dated_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Return advert rows that resolve to a scrape date, with their page and load IDs."""
    return Market.open(spark, source).sightings.select(
        ROW_ID, CODE, PARENT_ID, LOAD_ID, DATE
    )


def winning_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the load and row IDs selected by deduplication for each advert's daily snapshot."""
    return _get_raw_market(spark, source).snapshots(LOAD_ID, ROW_ID)


def stamped_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated sightings with the run's audit metadata."""
    market = Market.open(spark, source)
    return market.run.stamp(winning_sightings(spark, market))


def stored_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Write deduplicated sightings partitioned by date, so snapshots can be traced to loads."""
    market = Market.open(spark, source)
    table = market.table("curated", "winning_sightings", partition_by=DATE)
    return table.replace(winning_sightings(spark, market), market.run.run_id).read()


def snapshot_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates that have snapshots. Loads without adverts contribute no dates."""
    return observed_dates(Market.open(spark, source).sightings)


def scrape_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first scrape date (opening stock) and the last scrape date (live adverts)."""
    date_bounds = [F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")]
    return Market.open(spark, source).sightings.agg(*date_bounds)


def snapshots_per_date(spark: SparkSession, source: Source) -> DataFrame:
    """Count snapshots per scrape date, newest first."""
    return count_by_date(Market.open(spark, source).presence, "adverts").orderBy(
        F.desc(DATE)
    )


def live_sightings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated sightings for the latest scrape date."""
    return _get_raw_market(spark, source).live(LOAD_ID, ROW_ID)


def _get_raw_market(spark: SparkSession, source: Source) -> Market:
    """Return a ``Market`` backed by raw rows, since stored snapshots have no load ID."""
    return Market.open(spark, source).fork(Market)
