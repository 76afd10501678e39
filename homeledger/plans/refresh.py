"""Full refresh of the warehouse, with support for resuming an interrupted run."""

import json
import logging
import time
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import RUN_ID
from homeledger.plans.market import Market, RefreshedMarket, Source
from homeledger.plans.models import MODELS, Model
from homeledger.plans.staging import STAGED_SOURCES
from homeledger.session import with_thread_context
from homeledger.sources import files
from homeledger.sources.scratch import release_shuffles, scratch_scope
from homeledger.sources.stored import StoredTable

log = logging.getLogger(__name__)

_COMPLETED_STATUSES = ("success", "kept")
_OUTCOME_SCHEMA = (
    "table_name string, layer string, status string, row_count bigint, seconds double,"
    " message string"
)


@dataclass(frozen=True)
class BuildOutcome:
    """The result of one table build: success, kept (from an earlier attempt), error or skipped."""

    table_name: str
    layer: str
    status: str
    row_count: int | None
    seconds: float
    message: str

    @property
    def complete(self) -> bool:
        return self.status in _COMPLETED_STATUSES


class RefreshError(RuntimeError):
    """Raised when at least one table fails to build. The others are complete or unchanged."""

    def __init__(self, outcomes: Sequence[BuildOutcome]):
        failures = [
            f"{o.table_name}: {o.message}" for o in outcomes if o.status == "error"
        ]
        super().__init__("; ".join(failures))
        self.outcomes = outcomes


def refresh(
    market: Market, resume: bool = False, models: Sequence[Model] = MODELS
) -> list[BuildOutcome]:
    """Publish the staging views and overwrite all nine tables under ``market.output``.

    Everything is rebuilt, because a late load or a new verdict changes the whole history. If a
    table fails, only its downstream tables are skipped. The outcomes are written to the refresh
    log before ``RefreshError`` is raised.

    With ``resume``, the latest refresh is continued if it has the same run id. Its completed
    tables are reused unless an upstream table is rebuilt.
    """
    for source in STAGED_SOURCES:
        market.publish_view(source)
    raw_market = market.fork(Market)
    refreshed_market = market.fork(RefreshedMarket)
    label = _begin_refresh(market, resume)
    completed_tables = _get_completed_tables(market, label, models) if resume else set()
    futures: dict[str, Future[BuildOutcome]] = {}

    def run_model(model: Model) -> BuildOutcome:
        upstream = [futures[name].result() for name in model.needs]
        if missing := [
            outcome.table_name for outcome in upstream if not outcome.complete
        ]:
            return BuildOutcome(
                model.name, model.layer, "skipped", None, 0.0, f"needs {missing[0]}"
            )
        reuse = model.name in completed_tables and all(
            outcome.status == "kept" for outcome in upstream
        )
        return _build_model(
            model, refreshed_market if model.needs else raw_market, label, reuse
        )

    with scratch_scope(market.spark), ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                with_thread_context(market.spark, run_model), model
            )
    release_shuffles(market.spark)

    outcomes = [future.result() for future in futures.values()]
    _log_outcomes(market, label, outcomes)
    if not all(outcome.complete for outcome in outcomes):
        raise RefreshError(outcomes)
    return outcomes


def refresh_log(market: Market) -> StoredTable:
    """Return the log of build outcomes per table and attempt, with run id and refresh label."""
    return market.table("operations", "refresh_log")


def full_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the nine curated and reporting tables, and report each one's stored row count."""
    market = Market.open(spark, source)
    refresh(market)
    entries = refresh_log(market).read()
    latest = entries.filter(
        F.col("finished_at") == entries.select(F.max("finished_at")).scalar()
    )
    return latest.select("table_name", "layer", "status", "row_count", RUN_ID)


def _begin_refresh(market: Market, resume: bool) -> str:
    """Record the start of a refresh before it writes any table, and return its version label.

    Refreshes are numbered, because a run id may be reused for newer data.
    """
    spark = market.spark
    marker_dir = f"{market.output}/operations/refresh_starts"
    numbers = [
        int(name) for name in files.list_names(spark, marker_dir) if name.isdecimal()
    ]
    number = max(numbers, default=0)
    marker = json.dumps({"run_id": market.run.run_id})
    if not (
        resume
        and number
        and files.read_text(spark, f"{marker_dir}/{number:08d}") == marker
    ):
        number += 1
        files.write_text_atomically(spark, f"{marker_dir}/{number:08d}", marker)
    return f"refresh {number}"


def _get_completed_tables(
    market: Market, label: str, models: Sequence[Model]
) -> set[str]:
    """Return the tables published under ``label``, except those last logged as failed or skipped.

    A published table with no logged outcome counts as completed, since the application may have
    crashed before writing the log.
    """
    log_schema = f"{_OUTCOME_SCHEMA}, label string, finished_at timestamp"
    entries = refresh_log(market).read(or_empty=log_schema)
    by_table = entries.filter(F.col("label") == label).groupBy("table_name")
    statuses = by_table.agg(F.max_by("status", "finished_at")).collect()
    failed = {name for name, status in statuses if status not in _COMPLETED_STATUSES}
    return {m.name for m in models if m.table(market).version().label == label} - failed


def _log_outcomes(market: Market, label: str, outcomes: Sequence[BuildOutcome]) -> None:
    for outcome in outcomes:
        log.info("%s", outcome)
    arrow_table = pa.Table.from_pylist([asdict(outcome) for outcome in outcomes])
    report = market.spark.createDataFrame(arrow_table, _OUTCOME_SCHEMA).coalesce(1)
    entries = report.withColumns(
        {"label": F.lit(label), "finished_at": F.current_timestamp()}
    )
    refresh_log(market).append(market.run.stamp(entries))


def _build_model(model: Model, market: Market, label: str, reuse: bool) -> BuildOutcome:
    start_time = time.monotonic()
    try:
        if reuse:
            status, row_count = "kept", model.table(market).read().count()
        else:
            status, row_count = "success", model.publish(market, label).count()
        message = f"{row_count} rows"
    except Exception as error:
        log.exception("Could not build %s", model.name)
        status, row_count, message = "error", None, f"{type(error).__name__}: {error}"
    return BuildOutcome(
        model.name,
        model.layer,
        status,
        row_count,
        time.monotonic() - start_time,
        message,
    )
