"""Tables maintained incrementally from the advert stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, ROW_ID
from homeledger.functions.adverts import listing_url
from homeledger.maintenance.merging import KeyedTable
from homeledger.maintenance.snapshots import merge_sightings
from homeledger.operators.joins import join_null_safe
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.series import Calendar
from homeledger.plans.flow import flow_from_lifespans
from homeledger.plans.market import Market, Source
from homeledger.plans.snapshots import latest_load_order
from homeledger.plans.staging import stage_source
from homeledger.sources.scratch import materialize
from homeledger.streaming.dating import SightingStream
from homeledger.streaming.running import run_append_stream

_STATE_SCHEMA = (
    f"{CODE} string, {DATE} date, {LOAD_ID} string, {ROW_ID} string, price double,"
    " dates array<date>"
)


def stream_daily_snapshots(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Update the fact table as adverts arrive, quarantining rows until their date is known."""
    market = Market.open(spark, source)
    snapshots_table = market.table(
        "streaming", "daily_snapshots", partition_by=DATE, rebalance=False
    )
    sighting_stream = SightingStream(market, "daily_snapshots")
    sighting_stream.run(lambda batch: merge_sightings(snapshots_table, batch), every)
    return snapshots_table.read(or_empty=_STATE_SCHEMA).select(
        DATE, CODE, LOAD_ID, ROW_ID, "price"
    )


class AdvertState:
    """State table holding each code's scrape dates and its latest sighting by date and load order.

    Merging uses a set union and a maximum, so it is idempotent and independent of arrival order
    and batch boundaries. Null codes are kept as one advert, as their dates are still scrape dates.
    """

    def __init__(self, market: Market, name: str):
        self.table = KeyedTable(market.table("streaming", name), [CODE])
        self.sightings = SightingStream(market, name, "price")

    def merge(self, sightings_df: DataFrame) -> None:
        incoming_df = materialize(sightings_df.drop(PARENT_ID)).withColumn(
            "dates", F.array(DATE)
        )
        changed_codes_df = incoming_df.select(CODE).distinct()
        existing_df = join_null_safe(
            self.table.read(_STATE_SCHEMA), changed_codes_df, [CODE], "left_semi"
        )
        combined_df = existing_df.unionByName(incoming_df)
        exploded_df = combined_df.select(CODE, F.explode("dates").alias("day"))
        dates_df = exploded_df.groupBy(CODE).agg(F.collect_set("day").alias("dates"))
        latest_df = keep_one_per_key(
            combined_df.drop("dates"), [CODE], [F.desc(DATE), *latest_load_order()]
        )
        self.table.upsert(join_null_safe(latest_df, dates_df, [CODE]))

    def read(self) -> DataFrame:
        date_bounds = {"first_date": F.array_min("dates"), "last_date": F.col(DATE)}
        return self.table.read(_STATE_SCHEMA).withColumns(date_bounds)


def stream_advert_state(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Update each advert's first and last seen dates and latest price as rows arrive."""
    market = Market.open(spark, source)
    state = AdvertState(market, "advert_state")
    state.sightings.run(state.merge, every)
    adverts_df = state.read()
    # Compute the live flag on read; storing it would rewrite every advert on each new date.
    is_live = F.col("last_date") == adverts_df.select(F.max("last_date")).scalar()
    return adverts_df.dropna(subset=CODE).select(
        CODE,
        "first_date",
        "last_date",
        F.size("dates").cast("long").alias("dates_seen"),
        F.col("price").alias("last_price"),
        is_live.alias("live"),
    )


def stream_market_flow(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of additions and removals, retracting a removal if the advert returns.

    The report is recomputed from one state row per advert, without rescanning the source rows.
    """
    market = Market.open(spark, source)
    state = AdvertState(market, "market_flow_adverts")
    report_table = market.table("streaming", "market_flow")

    def process_batch(batch_df: DataFrame) -> None:
        state.merge(batch_df)
        adverts_df = state.read()
        calendar = Calendar.of(adverts_df.select(F.explode("dates").alias(DATE)))
        lifespans_df = adverts_df.dropna(subset=CODE).select(
            CODE, "first_date", "last_date"
        )
        report_table.replace(
            flow_from_lifespans(lifespans_df, market.renewed().memberships, calendar)
        )

    state.sightings.run(process_batch, every)
    return report_table.read(
        or_empty=f"{DATE} date, properties_added bigint, properties_removed bigint"
    )


def stream_price_drop_alerts(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Append one alert per advertised price drop, deduplicating its repeats in later scrapes.

    A streaming aggregation replaces ``dropDuplicates`` because it combines duplicates before the
    shuffle. A price drop is new when its earliest and latest batch timestamps are equal.
    """
    market = Market.open(spark, source)
    new_alerts_df = (
        stage_source("adverts", market.sources.stream("adverts"))
        .filter(F.col(CODE).isNotNull() & F.col("drop_date").isNotNull())
        .filter(F.col("price_drop_value") > 0)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(CODE, "drop_date", "price_drop_value")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("new"))
        .filter("new")
        .drop("new")
        .withColumn("lookup_link", listing_url(prefix=market.url_prefix))
    )
    alerts_table = market.table("streaming", "price_drop_alerts")
    run_append_stream(new_alerts_df, alerts_table, market, "price_drop_alerts", every)
    return alerts_table.read(or_empty=new_alerts_df.schema)
