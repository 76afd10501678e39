"""Assign scrape dates to streamed adverts when adverts, pages and loads arrive in any order.

A load is recorded on completion, so its adverts often arrive before their date can be resolved.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.columns import DATE, LOAD_ID, ROW_ID
from homeledger.maintenance.snapshots import Sightings
from homeledger.operators.joins import union_all
from homeledger.operators.ranking import drop_copies
from homeledger.operators.wide import ROW_ADDRESS_COLUMNS, WideRows, with_row_address
from homeledger.plans.market import ADVERT_KEYS, Market
from homeledger.plans.snapshots import date_adverts, undated_adverts
from homeledger.plans.staging import stage_source
from homeledger.streaming.running import run_foreach_batch

_DATING_SOURCES = ("result_pages", "loads")


class SightingStream:
    """A stream of advert rows enriched with their scrape date and load.

    Rows contain the code, lineage and ``columns``, or all columns as ``WideRows`` if none are given.
    Rows whose date is not yet known are held in the ``quarantine`` table and retried on every
    batch. If a load is recorded again with a different date, its rows are reprocessed.
    """

    def __init__(self, market: Market, name: str, *columns: Column | str):
        self.market = market
        self.name = name
        self.columns = columns
        self.quarantine = market.table("streaming", f"{name}_undated")
        self._applied_loads = market.table("streaming", f"{name}_loads")

    def run(
        self, merge_batch: Callable[[Sightings], object], every: str | None
    ) -> None:
        """Pass each batch to ``merge_batch``, which must be idempotent as rows may be replayed."""
        sources, had_batch = self.market.sources, False
        adverts_df = self._wanted(stage_source("adverts", sources.stream("adverts")))
        adverts_df = adverts_df if self.columns else with_row_address(adverts_df)
        # These streams add no rows; they ensure that a new page or load also triggers a batch.
        trigger_streams = [
            sources.stream(name).select().filter(F.lit(False))
            for name in _DATING_SOURCES
        ]

        def process_batch(batch_df: DataFrame) -> None:
            nonlocal had_batch
            had_batch = True
            quarantined_df = with_row_address(
                self.quarantine.read(
                    or_empty=batch_df.drop(*ROW_ADDRESS_COLUMNS).schema
                )
            )
            self._take_in(
                batch_df.union(quarantined_df.select(batch_df.columns)), merge_batch
            )

        run_foreach_batch(
            union_all([adverts_df, *trigger_streams]),
            process_batch,
            self.market,
            self.name,
            every,
        )
        if not had_batch and self.quarantine.exists():
            # Retry quarantined rows anyway: a table overwritten in place does not trigger a batch.
            self._take_in(self.quarantine.read(), merge_batch)

    def _wanted(self, adverts_df: DataFrame) -> DataFrame:
        return (
            adverts_df.select(*ADVERT_KEYS, *self.columns)
            if self.columns
            else adverts_df
        )

    def _to_choose_from(self, df: DataFrame) -> DataFrame | WideRows:
        return df if self.columns else WideRows.of(df, *ADVERT_KEYS)

    def _set_aside(self, rows: DataFrame | WideRows) -> None:
        deduplicated_rows = rows.transform(drop_copies, [ROW_ID])
        self.quarantine.replace(
            deduplicated_rows if self.columns else deduplicated_rows.whole()
        )

    def _take_in(
        self, incoming_df: DataFrame, merge_batch: Callable[[Sightings], object]
    ) -> None:
        market = self.market.renewed()
        rows = self._to_choose_from(incoming_df)
        if not all(map(market.sources.has_landed, _DATING_SOURCES)):
            self._set_aside(rows)
            return
        merge_batch(rows.transform(date_adverts, market.dated_pages))
        loads_df = market.staged("loads").select(LOAD_ID, DATE).dropna()
        if self._applied_loads.exists() and market.sources.has_landed("adverts"):
            applied_loads_df = self._applied_loads.read()
            redated_loads_df = loads_df.subtract(applied_loads_df).join(
                applied_loads_df, LOAD_ID, "left_semi"
            )
            if not redated_loads_df.isEmpty():
                pages_df = market.dated_pages.join(
                    redated_loads_df, [LOAD_ID, DATE], "left_semi"
                )
                reloaded_rows = self._to_choose_from(
                    self._wanted(market.staged("adverts"))
                )
                merge_batch(reloaded_rows.transform(date_adverts, pages_df))
        self._set_aside(rows.transform(undated_adverts, market.dated_pages))
        self._applied_loads.replace(loads_df)
