"""Scrape completeness checks. An incomplete scrape appears in reports as a spike in removals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import DATE, LOAD_ID, PARENT_ID, ROW_ID, UPLOAD_ID
from homeledger.functions.adverts import default_if_null
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.series import count_by_date, fill_date_spine
from homeledger.plans.market import Market, Source
from homeledger.plans.stock import get_duplicate_snapshot_keys
from homeledger.sources.scratch import materialize

# Flag a scrape as "thin" when its advert count is below this percentage of the previous scrape's.
LOW_VOLUME_PERCENT = 80

# Gives a weight of 0.85 to a scrape missing 2% of its adverts, and 0.004 to one missing half.
_CONFIDENCE_EXPONENT = 8


def scrape_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count adverts and unique homes per calendar day, flagging missing and low-volume scrapes."""
    market = Market.open(spark, source)
    presence = materialize(market.presence)
    date_range_df = presence.agg(F.sequence(F.min(DATE), F.max(DATE)).alias("days"))
    daily_counts_df = fill_date_spine(
        date_range_df.select(F.explode("days").alias(DATE)),
        [
            count_by_date(presence, "adverts"),
            count_by_date(
                get_duplicate_snapshot_keys(presence, market.memberships), "duplicates"
            ),
        ],
    )
    preceding_window = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    non_empty_scrape = F.when(F.col("adverts") > 0, F.struct(DATE, "adverts"))
    previous_scrape = F.last(non_empty_scrape, ignorenulls=True).over(preceding_window)
    state = (
        F.when(F.col("adverts") == 0, "missing")
        .when(
            F.col("adverts") * 100 < previous_scrape["adverts"] * LOW_VOLUME_PERCENT,
            "thin",
        )
        .otherwise("ok")
    )
    return daily_counts_df.select(
        F.col(DATE).alias("calendar_date"),
        "adverts",
        (F.col("adverts") - F.col("duplicates")).alias("homes"),
        F.try_divide("duplicates", "adverts").alias("duplicate_share"),
        previous_scrape[DATE].alias("previous_scrape_date"),
        state.alias("state"),
    )


def load_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile received page and advert counts against reported totals, per load and search."""
    market = Market.open(spark, source)
    adverts_per_page_df = (
        market.staged("adverts")
        .groupBy(F.col(PARENT_ID).alias("page_id"))
        .agg(F.count_distinct(ROW_ID).alias("adverts"))
    )
    searches_df = (
        market.staged("result_pages")
        .withColumnsRenamed({ROW_ID: "page_id", UPLOAD_ID: LOAD_ID})
        .select("page_id", LOAD_ID, "alert_name", "total_pages", "actual_page", "total")
        .distinct()
        .join(adverts_per_page_df, "page_id", "left")
        .groupBy(LOAD_ID, "alert_name")
        .agg(
            F.max("total_pages").alias("expected_pages"),
            F.count_distinct("actual_page").alias("received_pages"),
            F.max("total").alias("expected_adverts"),
            default_if_null(F.sum("adverts"), 0).alias("received_adverts"),
        )
    )
    finished_df = market.staged("loads").filter(
        (F.col("status") == 0) & F.col(DATE).isNotNull()
    )
    is_complete = (
        F.col("recorded")
        & (F.col("received_pages") >= F.col("expected_pages"))
        & (F.col("received_adverts") >= F.col("expected_adverts"))
    )
    flagged_df = flag_presence(searches_df, finished_df, [LOAD_ID], "recorded")
    return flagged_df.withColumn("complete", default_if_null(is_complete, False))


def compute_scrape_confidence(market: Market, cutoff: Column) -> DataFrame:
    """Compute the confidence that an absent advert was removed, for each date up to ``cutoff``.

    The ``trust`` weight is based on the ratio of received adverts to the totals the pages report,
    so a real market decline is not penalized. A search missing between two dates where it appears
    counts as not received. Weights are never zero, and dates without totals are omitted.
    """
    loads_df = (
        market.staged("loads")
        .select(LOAD_ID, DATE)
        .distinct()
        .filter(F.col(DATE) <= cutoff)
    )
    capped_received = F.least("received_adverts", "expected_adverts")
    df = materialize(
        load_completeness(market.spark, market)
        .filter(F.col("expected_adverts") > 0)
        .join(loads_df, LOAD_ID)
        .groupBy("alert_name", DATE)
        .agg(
            F.max(capped_received).alias("received"),
            F.max("expected_adverts").alias("expected"),
        )
    )
    date_range = F.explode(F.sequence(F.min(DATE), F.max(DATE))).alias(DATE)
    spine_df = df.groupBy("alert_name").agg(
        date_range, F.avg("expected").alias("usual")
    )
    actual = F.sum(default_if_null("received", 0))
    expected = F.sum(F.coalesce("expected", "usual"))
    weight = F.pow((actual + 1) / (expected + 1), _CONFIDENCE_EXPONENT).alias("trust")
    return materialize(
        join_null_safe(spine_df, df, ["alert_name", DATE]).groupBy(DATE).agg(weight)
    )
