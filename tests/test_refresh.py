from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from homeledger.catalog import jobs
from homeledger.columns import PAIR, RUN_ID
from homeledger.plans.market import Market, RefreshedMarket
from homeledger.plans.models import FLOW, MODELS, QUEUE, SNAPSHOTS, STATUS
from homeledger.plans.refresh import RefreshError, refresh, refresh_log
from homeledger.plans.run import Run
from homeledger.plans.staging import STAGED_SOURCES
from homeledger.sources.landed import Sources
from tests.compare import get_query_plan, collect_tuples
from tests.markets import build_four_day_market

EXPECTED_COLUMN_COUNTS = {
    "daily_snapshots": 73,
    "unique_homes_daily": 73,
    "unique_homes_latest": 76,
}


def failing_status(market):
    failing_id = F.when(F.col("advert_live"), F.raise_error("disk full")).otherwise(
        F.col("ID")
    )
    return STATUS.build(market).withColumn("ID", failing_id)


MODELS_WITH_FAILING_STATUS = [
    replace(m, build=failing_status) if m is STATUS else m for m in MODELS
]


@pytest.fixture(scope="module")
def refreshed(spark, awkward):
    market = Market.open(spark, awkward)
    refresh(market)
    return RefreshedMarket(market.sources, market.output)


def test_staging_views_are_queryable(spark, refreshed):
    for source in STAGED_SOURCES:
        view_df = spark.sql(f"SELECT {RUN_ID} FROM stg_{source}")
        assert view_df.count() == refreshed.staged(source).count()


def test_live_adverts_scan_is_pruned_to_one_date_partition(refreshed, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(refreshed.live("price"))
    partition_filters = plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "2024-02-02" in partition_filters


def test_failed_refresh_leaves_tables_intact_and_can_be_resumed(spark, tmp_path):
    def make_market(builder, run_id):
        sources = Sources.in_folder(spark, builder.write(tmp_path / run_id))
        return Market(
            sources, str(tmp_path / "warehouse"), Run(run_id, datetime(2024, 3, 1))
        )

    def get_run_ids(model):
        return collect_tuples(
            model.table(second_market).read().select(RUN_ID).distinct()
        )

    refresh(make_market(build_four_day_market(), "first"))
    second_market = make_market(build_four_day_market().different(601, 602), "second")
    with pytest.raises(RefreshError, match="disk full"):
        refresh(second_market, models=MODELS_WITH_FAILING_STATUS)
    assert get_run_ids(STATUS) == get_run_ids(FLOW) == [("first",)]
    assert STATUS.table(second_market).read().count() == 10
    log_df = refresh_log(second_market).read().filter(F.col(RUN_ID) == "second")
    status_by_table = dict(collect_tuples(log_df, "table_name", "status"))
    assert (
        sorted(status_by_table.values())
        == ["error"] + ["skipped"] * 5 + ["success"] * 3
    )

    snapshots_version = SNAPSHOTS.table(second_market).version()
    reused_tables = {
        o.table_name
        for o in refresh(second_market.renewed(), resume=True)
        if o.status == "kept"
    }
    assert reused_tables == {
        name for name, status in status_by_table.items() if status == "success"
    }
    assert SNAPSHOTS.table(second_market).version() == snapshots_version
    assert all(get_run_ids(model) == [("second",)] for model in MODELS)
    assert collect_tuples(QUEUE.table(second_market).read(), *PAIR) == [("201", "203")]
    assert SNAPSHOTS.table(second_market).read().count() == 40


def test_resume_after_crash_before_outcomes_are_logged(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    market = Market.open(spark, build_four_day_market().write(tmp_path))
    refresh(market, models=MODELS[:3])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("homeledger.plans.refresh._log_outcomes", simulate_crash)
        refresh(market, models=MODELS_WITH_FAILING_STATUS[:3])
    outcomes = refresh(market.renewed(), resume=True, models=MODELS[:3])
    assert [outcome.status for outcome in outcomes] == ["kept", "kept", "success"]


def test_next_run_gets_new_id_only_when_unpinned():
    pinned = Run("chosen", datetime(2024, 3, 1))
    unpinned = Run.now()
    assert pinned.following() == pinned
    assert unpinned.following().run_id != unpinned.run_id
