"""Incremental updates to the date-partitioned fact table between full refreshes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, ROW_ID
from homeledger.operators.joins import union_all
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.series import Calendar, count_by_date, date_literal
from homeledger.operators.wide import WideRows
from homeledger.plans.market import Market, Source
from homeledger.plans.models import SNAPSHOTS
from homeledger.plans.snapshots import keep_winners, latest_load_order
from homeledger.sources.scratch import materialize, scratch_scope
from homeledger.sources.stored import StoredTable

Sightings = DataFrame | WideRows

_RANKING_COLUMNS = (CODE, DATE, LOAD_ID, ROW_ID)


def update_snapshots(
    spark: SparkSession, source: Source, since: str | None = None
) -> DataFrame:
    """Rebuild the recent partitions of the warehouse fact table and return row counts by date.

    Dates from ``since`` onward are rebuilt. It defaults to the last stored date, which may have
    received another load since it was written.
    """
    market = Market.open(spark, source).fork(Market)
    table = SNAPSHOTS.table(market)
    stored_dates = Calendar.of(table.read(or_empty=f"{DATE} date")).dates
    last_stored_date = max(stored_dates, default=date.min)
    start_date = date_literal(date.fromisoformat(since) if since else last_stored_date)
    with scratch_scope(spark):
        append_scrape(table, market.run.stamp(market.snapshots_since(start_date)))
    return count_by_date(table.read(), "adverts").withColumn(
        "rebuilt", F.col(DATE) >= start_date
    )


def merge_loads(table: StoredTable, sightings: Sightings) -> None:
    """Upsert sightings from complete loads, in any order. Only a later load replaces a stored row.

    The table stores each row's load id, so the raw rows of earlier loads are not needed again.
    """
    _merge(table, sightings, [F.desc(LOAD_ID), F.desc("_stored"), ROW_ID])


def merge_sightings(table: StoredTable, sightings: Sightings) -> None:
    """Upsert any subset of rows from any loads, with the same end result as a single batch."""
    _merge(table, sightings, [*latest_load_order(), F.desc("_stored")])


def _merge(
    table: StoredTable, sightings: Sightings, order_by: Sequence[Column | str]
) -> None:
    """Overwrite only the date partitions with inserts or updates. Only key columns are ranked."""
    with scratch_scope(table.spark):
        if isinstance(sightings, DataFrame):
            sightings = WideRows.of(materialize(sightings), *_RANKING_COLUMNS)
        if not table.exists():
            table.replace(sightings.transform(keep_winners).whole())
            return
        incoming_keys = materialize(sightings.keys).withColumn("_stored", F.lit(False))
        stored = WideRows.of(
            table.read().filter(Calendar.of(incoming_keys).covers()), *_RANKING_COLUMNS
        )
        all_keys = union_all(
            [stored.keys.withColumn("_stored", F.lit(True)), incoming_keys]
        )
        deduped_keys = materialize(keep_one_per_key(all_keys, [CODE, DATE], order_by))
        upsert_keys = deduped_keys.filter(~F.col("_stored")).select(
            sightings.keys.columns
        )
        changed = Calendar.of(upsert_keys)
        if changed.dates:
            retained_keys = deduped_keys.filter(
                F.col("_stored") & changed.covers()
            ).select(stored.keys.columns)
            table.replace_partitions(
                stored.whole(retained_keys).unionByName(sightings.whole(upsert_keys))
            )


@dataclass(frozen=True)
class SchemaChanges:
    """The columns that a scrape added to or removed from the table."""

    added: list[str]
    removed: list[str]


def append_scrape(table: StoredTable, snapshots: DataFrame) -> SchemaChanges:
    """Write complete date partitions of snapshots and evolve the table schema to match.

    In historical rows, added columns read as null and removed columns are dropped, without a
    rewrite. A type change raises ``TypeError``, since existing values might not convert safely.
    """
    history = table.read(or_empty=snapshots.schema)
    old_types = dict(history.dtypes)
    new_types = dict(snapshots.dtypes)
    if mismatched := [
        name
        for name in new_types
        if old_types.get(name, new_types[name]) != new_types[name]
    ]:
        raise TypeError(f"Columns changed type: {', '.join(mismatched)}")
    added = [n for n in new_types if n not in old_types]
    removed = [n for n in old_types if n not in new_types]

    if added and any(set(added) & set(version.columns) for version in table.versions()):
        # Rewrite the history: old files may hold stale values of a dropped column being re-added.
        table.replace(history)
    table.replace_partitions(snapshots)
    return SchemaChanges(added, removed)


def column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and the total row count, to validate a schema change."""
    count_exprs = [f"count(`{name}`) AS `{name}`" for name in df.columns]
    counts = df.selectExpr("count(*) AS row_count", *count_exprs)
    unpivoted = counts.unpivot("row_count", df.columns, "column_name", "filled")
    return unpivoted.select("column_name", "row_count", "filled")
