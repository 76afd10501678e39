"""The nine warehouse tables, with their storage locations, dependencies and build functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from homeledger.columns import DATE
from homeledger.functions.adverts import listing_url
from homeledger.operators.ranking import repeat_rows
from homeledger.plans import flow, stock
from homeledger.plans.market import Market
from homeledger.plans.memberships import with_status
from homeledger.plans.review_queue import MATCH_COLUMNS, review_queue
from homeledger.plans.sql_names import CatalogView
from homeledger.sources.stored import StoredTable


@dataclass(frozen=True)
class Model:
    """A warehouse table. In a refresh, ``build`` reads the stored upstream tables in ``needs``."""

    name: str
    layer: str
    build: Callable[[Market], DataFrame]
    needs: tuple[str, ...] = ()
    partition_by: str | None = None

    def table(self, market: Market) -> StoredTable:
        catalog_view = CatalogView(self.layer, self.name)
        options = {"partition_by": self.partition_by, "rebalance": False}
        return market.table(
            self.layer, self.name, on_publish=catalog_view.follow, **options
        )

    def publish(self, market: Market, label: str | None = None) -> DataFrame:
        """Build the table, replace the stored version, and read it back."""
        return self.table(market).replace(self.build(market), label).read()


def _build_snapshots(market: Market) -> DataFrame:
    return market.run.stamp(market.snapshots())


def _build_distinct_pairs(market: Market) -> DataFrame:
    return market.run.stamp(market.staged("reviewed_distinct"))


def _build_membership_status(market: Market) -> DataFrame:
    return market.run.stamp(
        with_status(market.memberships, market.spans, market.calendar)
    )


def _build_review_queue(market: Market) -> DataFrame:
    live_adverts = market.live(*MATCH_COLUMNS)
    return market.run.stamp(
        review_queue(live_adverts, market.memberships, market.different)
    )


def _build_daily_stock(market: Market) -> DataFrame:
    homes = stock.daily_stock(
        market.wide_snapshots(), market.presence, market.memberships
    )
    return market.run.stamp(homes)


def _build_latest_stock(market: Market) -> DataFrame:
    return market.run.stamp(stock.latest_stock(market.live(), market.membership_status))


def _build_homes_added(market: Market) -> DataFrame:
    events = market.run.stamp(market.earliest(*flow.EVENT_COLUMNS))
    histories = flow.member_histories(market.membership_status)
    added = flow.filter_whole_group_events(events, histories, market.calendar)
    return added.withColumn("lookup_link", listing_url(prefix=market.url_prefix))


def _build_homes_removed(market: Market) -> DataFrame:
    events = market.run.stamp(market.latest(*flow.EVENT_COLUMNS))
    histories = flow.member_histories(market.membership_status)
    return repeat_rows(flow.get_additions(events, histories, market.calendar), "copies")


def _build_market_flow(market: Market) -> DataFrame:
    added = ADDED.table(market).read()
    removed = REMOVED.table(market).read()
    return market.run.stamp(flow.get_removals(added, removed, market.calendar))


SNAPSHOTS = Model("daily_snapshots", "curated", _build_snapshots, partition_by=DATE)
DISTINCT_PAIRS = Model("verified_distinct_pairs", "curated", _build_distinct_pairs)
STATUS = Model(
    "membership_status", "curated", _build_membership_status, (SNAPSHOTS.name,)
)
QUEUE = Model(
    "duplicate_review_queue", "curated", _build_review_queue, (SNAPSHOTS.name,)
)

_CURATED = (SNAPSHOTS.name, STATUS.name)
DAILY_STOCK = Model(
    "unique_homes_daily", "reporting", _build_daily_stock, _CURATED, partition_by=DATE
)
LATEST_STOCK = Model("unique_homes_latest", "reporting", _build_latest_stock, _CURATED)
ADDED = Model("homes_added", "reporting", _build_homes_added, _CURATED)
REMOVED = Model("homes_removed", "reporting", _build_homes_removed, _CURATED)
FLOW = Model(
    "daily_market_flow", "reporting", _build_market_flow, (ADDED.name, REMOVED.name)
)

# Topological order: each table comes after its dependencies.
MODELS = (
    SNAPSHOTS,
    DISTINCT_PAIRS,
    STATUS,
    QUEUE,
    DAILY_STOCK,
    LATEST_STOCK,
    ADDED,
    REMOVED,
    FLOW,
)


def offer_to_sql(market: Market) -> None:
    """Register the nine stored tables as ``<layer>.<name>`` views that reflect later writes."""
    for model in MODELS:
        CatalogView(model.layer, model.name).register(model.table(market))
