"""Tests for the query plans used on long histories, run on small inputs with lowered thresholds."""

import pytest
from pyspark.sql import functions as F

from homeledger.catalog import jobs
from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, ROW_ID
from homeledger.operators.wide import ROW_ADDRESS_COLUMNS, WideRows
from homeledger.plans.market import Market, RefreshedMarket
from homeledger.plans.models import SNAPSHOTS
from homeledger.plans.refresh import refresh
from homeledger.sources.scratch import materialize
from tests.compare import (
    assert_same_rows,
    query_definition,
    get_query_plan,
    table,
    collect_tuples,
)
from tests.markets import SourceTableBuilder, day, build_four_day_market
from tests.shuffles import collect_shuffle_columns


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr("homeledger.operators.wide._MOST_BROADCAST_ROWS", 150)


@pytest.mark.parametrize("labels", [("a", "b"), ("a", None), ("a", "a")])
def test_mask_based_fetch_matches_plain_join(spark, labels):
    df = materialize(spark.range(0, 3_000, 1, 2).withColumn("key", F.col("id") % 3))
    lookup = table(
        spark, [(2, "c"), *((1, label) for label in labels)], "key long, label string"
    )
    fetched = (
        WideRows.of(df, "key").transform(lambda keys: keys.join(lookup, "key")).whole()
    )
    assert ("_mask" in get_query_plan(fetched)) == (len(set(labels)) == 2)
    assert_same_rows(fetched, df.join(lookup, "key").select(fetched.columns))


def test_update_snapshots_excludes_row_ids_from_observation_shuffles(spark, awkward):
    shuffles = collect_shuffle_columns(
        spark, lambda: jobs()["update_snapshots"](spark, awkward)
    )
    observation_shuffles = [
        columns
        for columns in shuffles
        if CODE in columns and columns & {PARENT_ID, LOAD_ID}
    ]
    assert observation_shuffles and not [
        columns for columns in observation_shuffles if ROW_ID in columns
    ]


def test_deduplication_keeps_lowest_row_id_of_latest_load(spark, tmp_path):
    builder = SourceTableBuilder()
    codes = [None, *range(100, 200)]
    for code in codes:
        for row_id, day_number, hour in zip(
            "amcxz", (1, 1, 1, 1, 2), (6, 9, 9, 9, 6), strict=True
        ):
            builder.advert(code, [day_number], hour, _dlt_id=f"{row_id}{code}")
    market = Market.open(spark, builder.write(tmp_path))
    expected = [
        (day(n), f"{row_id}{code}")
        for code in codes
        for n, row_id in ((1, "c"), (2, "z"))
    ]
    assert market.is_large
    assert collect_tuples(market.snapshots(), DATE, ROW_ID) == sorted(expected)


def test_earliest_and_latest_stored_snapshots_avoid_window_functions(spark, awkward):
    market = Market.open(spark, awkward)
    SNAPSHOTS.publish(market)
    refreshed = market.fork(RefreshedMarket)
    for get_actual, get_expected in (
        (refreshed.earliest, market.earliest),
        (refreshed.latest, market.latest),
    ):
        assert "Window" not in get_query_plan(get_actual(ROW_ID))
        assert_same_rows(get_actual(ROW_ID), get_expected(ROW_ID))


def test_repeated_refreshes_delete_only_their_own_superseded_files(spark, tmp_path):
    other_market = Market.open(spark, build_four_day_market().write(tmp_path))
    refresh(other_market, models=[SNAPSHOTS])
    market = Market(other_market.sources, other_market.output)
    for _ in range(3):
        refresh(market.renewed(), models=[SNAPSHOTS])
    (retained_folder,) = SNAPSHOTS.table(market).superseded_folders()
    assert retained_folder.endswith("00000002")
    assert SNAPSHOTS.table(market).read().count() == 40


def test_fill_patterns_are_aggregated_before_shuffle(spark, awkward):
    def run_job():
        return jobs()["column_fill_by_date"](spark, awkward)

    pattern_shuffles = [
        columns
        for columns in collect_shuffle_columns(spark, run_job)
        if "pattern" in columns
    ]
    assert pattern_shuffles == [{DATE, "pattern", "count"}]
    assert_same_rows(run_job(), query_definition(awkward, "column_fill_by_date"))


def test_change_feed_collapses_unchanged_days_over_long_history(spark, tmp_path):
    builder = (
        SourceTableBuilder()
        .advert(1, range(1, 131), price=1)
        .advert(2, [61, 62, 64, 124], price=2)
    )
    builder.advert(3, range(2, 63), price=3).advert(3, [63], price=4).advert(
        3, [64, 65], price=3
    )
    folder = builder.advert(4, [5, 7]).advert(4, [6], description="").write(tmp_path)

    def run_job():
        return jobs()["advert_change_feed"](spark, folder)

    price_shuffles = [
        columns
        for columns in collect_shuffle_columns(spark, run_job)
        if "price" in columns
    ]
    assert price_shuffles and all(
        "last_no" in columns or DATE not in columns for columns in price_shuffles
    )
    assert_same_rows(run_job(), query_definition(folder, "advert_change_feed"))


def test_pair_scores_rank_observations_once(spark, awkward):
    shuffles = collect_shuffle_columns(
        spark, lambda: jobs()["duplicate_pair_scores"](spark, awkward)
    )
    assert [columns for columns in shuffles if {CODE, PARENT_ID} <= columns] == [
        {CODE, PARENT_ID, *ROW_ADDRESS_COLUMNS}
    ]
