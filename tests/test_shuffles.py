"""Advert text columns dominate row size, so no job may shuffle them once per observation."""

import pytest

from homeledger.catalog import jobs
from homeledger.columns import AGENCY
from tests.compare import get_query_plan, collect_tuples
from tests.markets import SourceTableBuilder
from tests.shuffles import (
    LATEST_STOCK_SHUFFLES,
    collect_shuffle_columns,
    count_text_shuffles,
)

JOBS = [
    "daily_snapshots",
    "stream_daily_snapshots",
    "unique_homes_daily",
    "update_snapshots",
    "validate_adverts",
    "column_fill_by_date",
    "same_day_conflicts",
    "similar_descriptions",
    "advert_version_history",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_does_not_shuffle_text_columns(name, spark, awkward):
    assert count_text_shuffles(spark, lambda: jobs()[name](spark, awkward)) == 0


def test_full_refresh_shuffles_text_only_for_latest_stock(spark, awkward):
    shuffle_count = count_text_shuffles(
        spark, lambda: jobs()["full_refresh"](spark, awkward)
    )
    assert shuffle_count == LATEST_STOCK_SHUFFLES


def test_triggered_refresh_shuffles_text_only_for_latest_stock(spark, awkward):
    shuffle_count = count_text_shuffles(
        spark, lambda: jobs()["triggered_refresh"](spark, awkward)
    )
    assert shuffle_count == LATEST_STOCK_SHUFFLES


def test_version_history_distinguishes_null_from_empty_but_not_signed_zeros(
    spark, tmp_path
):
    builder = SourceTableBuilder().advert(1, [1], price=0.0).advert(1, [2], price=-0.0)
    builder.advert(1, [3], size=0.0).advert(1, [4], size=0.0, description="")
    history_df = jobs()["advert_version_history"](spark, builder.write(tmp_path))
    assert collect_tuples(history_df, "version", "dates_seen") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_change_feed_hashes_descriptions_before_any_shuffle(spark, awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(jobs()["advert_change_feed"](spark, awkward))
    assert "Exchange" not in plan.partition("sha2(")[2].partition("FileScan")[0]
    assert "sha2(" in plan


def test_pair_scores_shuffle_only_latest_description_per_advert(spark, awkward):
    assert (
        count_text_shuffles(
            spark, lambda: jobs()["duplicate_pair_scores"](spark, awkward)
        )
        == 1
    )


def test_removal_risk_shuffles_flags_instead_of_names(spark, awkward):
    shuffles = collect_shuffle_columns(
        spark, lambda: jobs()["removal_risk"](spark, awkward)
    )
    assert shuffles and not [
        columns for columns in shuffles if columns & {AGENCY, "operation"}
    ]
