"""Tests for the physical plans produced when no table is small enough to broadcast."""

import re

import pytest

from homeledger.catalog import jobs
from homeledger.history.changes import price_changes
from homeledger.plans.market import Market
from homeledger.plans.models import DAILY_STOCK, SNAPSHOTS
from tests.compare import get_query_plan

PAIRING_JOBS = [
    "duplicate_review_queue",
    "unique_homes_latest",
    "near_price_pairs",
    "candidate_pair_history",
    "relisted_adverts",
    "match_rule_evaluation",
    "nearest_comparables",
    "supply_hotspots",
]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def record_write(df):
        plans.append(get_query_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return plans


@pytest.mark.parametrize("name", PAIRING_JOBS)
def test_all_joins_are_equi_joins(name, spark, awkward, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    final_plan = get_query_plan(jobs()[name](spark, awkward))
    plans = "".join(written_plans) + final_plan
    assert "SortMergeJoin" in plans
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)


def test_daily_stock_and_snapshot_plans_have_no_hash_shuffles(spark, awkward):
    market = Market.open(spark, awkward)
    snapshots_plan, stock_plan = (
        get_query_plan(model.build(market)) for model in (SNAPSHOTS, DAILY_STOCK)
    )
    assert (
        stock_plan.count("hashpartitioning")
        == snapshots_plan.count("hashpartitioning")
        == 0
    )


def test_price_changes_prunes_unused_advert_columns(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    (read_schema,) = re.findall(
        r"struct<(property_code.*?)>", get_query_plan(price_changes(spark, awkward))
    )
    expected_columns = [
        "property_code",
        "price",
        "price_drop_value",
        "_dlt_parent_id",
        "_dlt_id",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
