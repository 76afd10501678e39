"""Shared job context: the sources, the datasets derived from them, and the output location."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, ROW_ID, RUN_ID, RUN_TIME
from homeledger.functions.adverts import LISTING_URL_PREFIX
from homeledger.operators.masks import bloom_semi_join
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.series import Calendar, lifespans
from homeledger.operators.wide import WideRows, are_many, with_row_address
from homeledger.plans.memberships import group_members, normalize_pairs, with_status
from homeledger.plans.run import TEST_RUN, Run
from homeledger.plans.snapshots import (
    date_adverts,
    join_page_dates,
    keep_winners,
    latest_load_order,
)
from homeledger.plans.staging import MEMBERSHIP_FEEDS, stage_source
from homeledger.plans.stock import distinct_stock
from homeledger.sources.landed import Sources
from homeledger.sources.schemas import ADVERTS
from homeledger.sources.scratch import new_scratch_path, materialize
from homeledger.sources.stored import WriteTracker, StoredTable

Columns = Sequence[Column | str]

# Columns needed to look up an advert row's scrape date and deduplicate it within that date.
ADVERT_KEYS = (CODE, PARENT_ID, ROW_ID)


class Market:
    """Scraped market data for one job, derived lazily from the landed sources.

    Jobs request only the snapshot columns they need, so the 70-column rows are pruned at the scan.
    Published tables are written under ``output``, which defaults to a new shared directory.
    """

    def __init__(
        self,
        sources: Sources,
        output: str | None = None,
        run: Run = TEST_RUN,
        url_prefix: str = LISTING_URL_PREFIX,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.output = output or new_scratch_path(self.spark, "output")
        self.run = run
        self.url_prefix = url_prefix
        self._staged: dict[str, DataFrame] = {}
        self._own_writes = WriteTracker()
        self._snapshot_addresses: DataFrame | None = None

    @staticmethod
    def open(spark: SparkSession, source: "Source") -> "Market":
        """Create a market from a directory of source tables, or return an existing one as is."""
        return (
            source
            if isinstance(source, Market)
            else Market(Sources.in_folder(spark, source))
        )

    def renewed(
        self, sources: Sources | None = None, run: Run | None = None
    ) -> "Market":
        """Return a market for the next run, including data landed since this one was opened."""
        sources = sources or self.sources
        run = run or self.run.following()
        next_market = Market(sources, self.output, run, self.url_prefix)
        next_market._own_writes = self._own_writes
        return next_market

    def fork(self, market_cls: type["Market"] | None = None) -> "Market":
        """Return a market for the same run and source files, with no derived data cached.

        Use a fork inside a ``scratch_scope``, so this market caches nothing that the scope deletes.
        """
        forked = (market_cls or type(self))(
            self.sources, self.output, self.run, self.url_prefix
        )
        forked._staged, forked._own_writes = self._staged, self._own_writes
        return forked

    def table(self, layer: str, name: str, **options) -> StoredTable:
        """Return a handle to the named table under ``output``, whether or not it exists yet."""
        path = f"{self.output}/{layer}/{name}"
        return StoredTable(self.spark, path, own_writes=self._own_writes, **options)

    def staged(self, source: str) -> DataFrame:
        """Return a staged source, pinned to the files that had landed at first access."""
        if source not in self._staged:
            self._staged[source] = stage_source(source, self.sources.read(source))
        return self._staged[source]

    def publish_view(self, source: str) -> DataFrame:
        """Register a staged source, with audit columns, as the temporary view ``stg_<source>``."""
        view = self.run.stamp(self.staged(source))
        view.createOrReplaceTempView(f"stg_{source}")
        return view

    @cached_property
    def memberships(self) -> DataFrame:
        """The union of both membership feeds, including nulls and duplicate uploads."""
        reviewed, additional = map(self.staged, MEMBERSHIP_FEEDS)
        return reviewed.unionByName(additional)

    @cached_property
    def members(self) -> DataFrame:
        """The distinct non-null (code, group) pairs."""
        return materialize(group_members(self.memberships))

    @cached_property
    def different(self) -> DataFrame:
        """The pairs verified as different homes, lower code first."""
        return normalize_pairs(self.staged("reviewed_distinct"))

    @cached_property
    def is_large(self) -> bool:
        return are_many(self.staged("adverts"))

    @cached_property
    def dated_pages(self) -> DataFrame:
        """Pages with scrape dates, materialized so their actual size decides the join strategy."""
        return materialize(
            join_page_dates(self.staged("result_pages"), self.staged("loads"))
        )

    @cached_property
    def sightings(self) -> DataFrame:
        """All advert rows with a scrape date, before deduplication."""
        return date_adverts(self.staged("adverts"), self.dated_pages)

    @cached_property
    def presence(self) -> DataFrame:
        """The code and date of every snapshot."""
        return self.sightings.select(CODE, DATE).distinct()

    @cached_property
    def calendar(self) -> Calendar:
        referenced_pages = self.staged("adverts").select(PARENT_ID).distinct()
        return Calendar.of(
            self.dated_pages.join(referenced_pages, PARENT_ID, "left_semi")
        )

    @cached_property
    def spans(self) -> DataFrame:
        """Each advert's first and last scrape date, which requires no deduplication."""
        return materialize(lifespans(self.sightings))

    @cached_property
    def membership_status(self) -> DataFrame:
        """Every membership row with its advert's dates and whether it is live."""
        return with_status(self.memberships, self.spans, self.calendar)

    def sighted(self, *columns: Column | str) -> DataFrame:
        """Like ``sightings``, projected to the keys and ``columns`` before any shuffle."""
        return date_adverts(
            self.staged("adverts").select(*ADVERT_KEYS, *columns), self.dated_pages
        )

    def wide_sightings(self, load_filter: Column) -> WideRows:
        """Return the observations whose load and date match ``load_filter``, as ``WideRows``."""
        pages = materialize(self.dated_pages.filter(load_filter))
        return WideRows.of(self.staged("adverts"), *ADVERT_KEYS).transform(
            date_adverts, pages
        )

    def wide_snapshots(self, columns: Sequence[str] = (), *keys: Column) -> WideRows:
        """Return snapshots with ``columns`` (all by default), keyed by code, date and ``keys``."""
        adverts = self.staged("adverts")
        adverts = adverts.select(*ADVERT_KEYS, *columns) if columns else adverts
        observations = WideRows.of(adverts, *ADVERT_KEYS, *keys).transform(
            date_adverts, self.dated_pages
        )
        return observations.transform(lambda df: keep_winners(df).drop(LOAD_ID))

    def snapshots(self, *columns: Column | str) -> DataFrame:
        """Return the code, date and ``columns`` (all advert columns by default) of every snapshot.

        Expressions are evaluated before the scrape date join, so a hash can be shuffled instead of
        its source text.
        """
        return self._winning(self.dated_pages, columns)

    def snapshots_since(self, start_date: Column, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, on or after ``start_date``. Only pages for those dates are joined."""
        recent_pages = materialize(self.dated_pages.filter(F.col(DATE) >= start_date))
        return self._winning(recent_pages, columns)

    def snapshots_before(self, end_date: Column, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, strictly before ``end_date``."""
        return self._winning(self.dated_pages.filter(F.col(DATE) < end_date), columns)

    def live(self, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, for the latest scrape date only."""
        return self.snapshots_since(self.calendar.last, *columns)

    def earliest(self, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, keeping each advert's earliest snapshot and excluding null codes."""
        return self._one_per_advert(F.asc(DATE), columns)

    def latest(self, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, keeping each advert's latest snapshot and excluding null codes."""
        return self._one_per_advert(F.desc(DATE), columns)

    def homes(self, *columns: Column | str) -> DataFrame:
        """Like ``snapshots``, deduplicated to one advert per home and excluding null codes."""
        return distinct_stock(self.snapshots(*columns), self.memberships)

    def live_homes(self, *columns: Column | str) -> DataFrame:
        """Like ``homes``, for the latest scrape date only."""
        return distinct_stock(self.live(*columns), self.memberships).drop(DATE)

    def _one_per_advert(self, date_order: Column, columns: Columns) -> DataFrame:
        return self._winning(self.dated_pages, columns, [CODE], [date_order]).dropna(
            subset=CODE
        )

    def _winning(
        self,
        pages: DataFrame,
        columns: Columns,
        keys: Sequence[str] = (CODE, DATE),
        primary_order: Sequence[Column] = (),
    ) -> DataFrame:
        """Deduplicate observations by key, fetching full rows and descriptions after ranking.

        In a large market all other values are deferred too, even row ids, which only break ties.
        """

        def deduplicate(adverts: DataFrame) -> DataFrame:
            order_by = [*primary_order, *latest_load_order()]
            return drop_unused_load_id(
                keep_one_per_key(date_adverts(adverts, pages), keys, order_by)
            )

        def drop_unused_load_id(df: DataFrame) -> DataFrame:
            return df if LOAD_ID in requested_names else df.drop(LOAD_ID)

        adverts, output_cols = self.staged("adverts"), [*ADVERTS, DATE]
        requested_names = [column for column in columns if isinstance(column, str)]
        if columns:
            output_cols = self.sightings.select(CODE, DATE, *columns).columns
            base_cols = (*ADVERT_KEYS, DATE, LOAD_ID)
            extra_cols = [
                c for c in columns if not (isinstance(c, str) and c in base_cols)
            ]
            adverts = adverts.select(*ADVERT_KEYS, *extra_cols)
        if self.is_large:
            deduplicated = self._ranked(adverts, pages)
            if primary_order:
                deduplicated = deduplicated.with_keys(*keys).transform(
                    keep_one_per_key, keys, primary_order
                )
            return (
                deduplicated.transform(drop_unused_load_id).whole().select(output_cols)
            )
        if columns and "description" not in requested_names:
            return deduplicate(adverts).select(output_cols)
        return (
            WideRows.of(adverts, *ADVERT_KEYS)
            .transform(deduplicate)
            .whole()
            .select(output_cols)
        )

    def _ranked(self, adverts: DataFrame, pages: DataFrame) -> WideRows:
        """Return the snapshots for ``pages``. The full file-backed history is ranked only once."""
        observations = WideRows.of(adverts, CODE, PARENT_ID).transform(
            date_adverts, pages
        )
        is_cacheable = (
            pages is self.dated_pages and "_row" in with_row_address(adverts).columns
        )
        if is_cacheable and self._snapshot_addresses is not None:
            return WideRows(observations.stored, self._snapshot_addresses)
        deduplicated = observations.first_per_key(
            [CODE, DATE], [F.desc(LOAD_ID)], ROW_ID
        )
        if is_cacheable:
            self._snapshot_addresses = deduplicated.keys
        return deduplicated


class RefreshedMarket(Market):
    """A market that reads snapshots from the tables a refresh wrote under ``output``.

    Use it to run many reports after one refresh without repeating the scrape date join for each.
    """

    @cached_property
    def _stored(self) -> DataFrame:
        return self.table("curated", "daily_snapshots").read()

    @cached_property
    def presence(self) -> DataFrame:
        return self._stored.select(CODE, DATE)

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.of(self._stored)

    @cached_property
    def spans(self) -> DataFrame:
        return materialize(lifespans(self._stored))

    @cached_property
    def membership_status(self) -> DataFrame:
        return self.table("curated", "membership_status").read().drop(RUN_TIME, RUN_ID)

    def wide_snapshots(self, columns: Sequence[str] = (), *keys: Column) -> WideRows:
        return WideRows.of(self.snapshots(*columns), CODE, DATE, *keys)

    def snapshots(self, *columns: Column | str) -> DataFrame:
        if columns:
            return self._stored.select(CODE, DATE, *columns)
        return self._stored.selectExpr(*ADVERTS, DATE)

    def snapshots_since(self, start_date: Column, *columns: Column | str) -> DataFrame:
        return self.snapshots(*columns).filter(F.col(DATE) >= start_date)

    def snapshots_before(self, end_date: Column, *columns: Column | str) -> DataFrame:
        return self.snapshots(*columns).filter(F.col(DATE) < end_date)

    def earliest(self, *columns: Column | str) -> DataFrame:
        return self._at_end("first_date", columns)

    def latest(self, *columns: Column | str) -> DataFrame:
        return self._at_end("last_date", columns)

    def _at_end(self, date_col: str, columns: Columns) -> DataFrame:
        snapshot_keys = self.spans.select(CODE, F.col(date_col).alias(DATE))
        return bloom_semi_join(self.snapshots(*columns), snapshot_keys)


# Job input: a directory of source tables, or a configured market.
Source = str | Market
