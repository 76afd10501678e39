"""Incremental ingestion of verdict uploads."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, GROUP, ROW_ID, UPLOAD_ID
from homeledger.functions.adverts import code_to_string
from homeledger.maintenance.merging import KeyedTable, append_new
from homeledger.operators.joins import join_null_safe, union_all
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import normalize_pairs
from homeledger.plans.review_queue import MATCH_COLUMNS, review_queue
from homeledger.plans.staging import MEMBERSHIP_FEEDS, VERDICT_FEEDS

_ROW_KEY = ["feed", ROW_ID]


def read_uploads(
    read_feed: Callable[[str], DataFrame], feeds: Sequence[str] = VERDICT_FEEDS
) -> DataFrame:
    """Union feeds into one batch or streaming DataFrame, with string ids and a ``feed`` column."""

    def read_tagged_feed(feed: str) -> DataFrame:
        df = read_feed(feed)
        return df.select(*map(code_to_string, df.columns), F.lit(feed).alias("feed"))

    return union_all(map(read_tagged_feed, feeds))


def split_latest_upload(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``read_uploads`` rows into each feed's earlier uploads and its latest upload."""
    join_keys = ["feed", UPLOAD_ID]
    latest_ids = F.broadcast(
        uploads.groupBy("feed").agg(F.max(UPLOAD_ID).alias(UPLOAD_ID))
    )
    earlier_uploads = join_null_safe(uploads, latest_ids, join_keys, "left_anti")
    return earlier_uploads, join_null_safe(uploads, latest_ids, join_keys, "left_semi")


class MembershipRegister:
    """Stores one row per membership, with its source row count and first and last upload ids."""

    def __init__(self, market: Market):
        self.received = market.table("verdicts", "membership_rows")
        self.quarantine = market.table("verdicts", "blank_membership_rows")
        self.register = KeyedTable(
            market.table("verdicts", "memberships"), [CODE, GROUP]
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert memberships from ``read_uploads``, quarantining rows with a null code or group.

        Affected memberships are recomputed from all received rows rather than incremented,
        so neither a replay nor a failure between writes can double-count a row.
        """
        keys = [CODE, GROUP]
        is_valid = F.col(CODE).isNotNull() & F.col(GROUP).isNotNull()
        append_new(self.quarantine, uploads.filter(~is_valid), _ROW_KEY)
        received = append_new(self.received, uploads.filter(is_valid), _ROW_KEY).read()
        self.register.upsert(
            join_null_safe(received, uploads.select(keys).distinct(), keys, "left_semi")
            .groupBy(keys)
            .agg(
                F.count("*").alias("source_rows"),
                F.min(UPLOAD_ID).alias("first_load_id"),
                F.max(UPLOAD_ID).alias("last_load_id"),
                F.bool_or(F.col("feed") == "reviewed_duplicates").alias("reviewed"),
            )
        )


def register_memberships(
    spark: SparkSession, source: Source, after: str = ""
) -> DataFrame:
    """Merge the membership uploads into the stored register, and return the register.

    If ``after`` is set, only uploads with a greater id are read.
    """
    market = Market.open(spark, source)
    memberships = MembershipRegister(market)
    uploads = read_uploads(market.sources.read, MEMBERSHIP_FEEDS)
    memberships.merge(uploads.filter(F.col(UPLOAD_ID) > after) if after else uploads)
    return memberships.register.read()


class ReviewLoop:
    """Keeps a stored review queue in sync with the verdicts received so far.

    Live adverts are extracted from the history once, and their pairs are refiltered on each upload.
    """

    def __init__(self, market: Market, layer: str):
        self.market = market
        self.verdicts = market.table(layer, "verdicts")
        self.queue = market.table(layer, "queue")
        self.adverts = market.table(layer, "live_adverts")

    def start_from(self, uploads: DataFrame) -> DataFrame:
        """Overwrite the stored verdicts with ``read_uploads`` rows and return the rebuilt queue."""
        return self._requeue(self.verdicts.replace(uploads.distinct()).read())

    def take_in(self, uploads: DataFrame) -> DataFrame:
        """Append the ``read_uploads`` rows that are not yet stored and return the rebuilt queue."""
        return self._requeue(append_new(self.verdicts, uploads, _ROW_KEY).read())

    @cached_property
    def _live(self) -> DataFrame:
        return self.adverts.replace(self.market.fork().live(*MATCH_COLUMNS)).read()

    def _requeue(self, verdicts: DataFrame) -> DataFrame:
        memberships = verdicts.filter(F.col("feed").isin(*MEMBERSHIP_FEEDS))
        queue = review_queue(self._live, memberships, normalize_pairs(verdicts))
        return self.queue.replace(queue).read()
