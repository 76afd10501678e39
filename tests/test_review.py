"""Tests for the review queue with dense locations and out-of-range coordinates."""

import csv
import random
from pathlib import Path

import pytest

from homeledger.columns import AGENCY, CODE, GROUP, PAIR
from homeledger.plans import review_queue as queueing
from homeledger.plans.review_queue import review_queue
from homeledger.sources.scratch import materialize
from homeledger.steps.pairing import queued_pairs
from tests.compare import table, collect_tuples
from tests.markets import SourceTableBuilder


def test_two_large_groups_at_one_location_do_not_explode_materialized_rows(
    spark, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts, advert_count = [], 2_000
    monkeypatch.setattr(queueing, "materialize", materialize_and_count)
    live_df = spark.range(advert_count).selectExpr(
        f"string(id) AS {CODE}",
        f"string(id % 2) AS {GROUP}",
        f"string(id % 7) AS {AGENCY}",
        "1D AS price",
        "id / 1e7 AS latitude",
        "0D AS longitude",
    )
    reviewed_pairs_df = table(spark, [("0", "1")], " string, ".join(PAIR) + " string")
    queue = collect_tuples(
        review_queue(live_df.drop(GROUP), live_df, reviewed_pairs_df)
    )
    assert queue == [("0", "1003", "0", "1"), ("1", "10", "1", "0")]
    assert max(row_counts) <= advert_count + 2


def test_out_of_range_coordinates_pair_with_their_wrapped_location(spark, tmp_path):
    builder = SourceTableBuilder()
    for code, (lat, lon) in enumerate(
        [(10, 181), (10, -179), (91, 0), (89, 180), (None, 0)]
    ):
        builder.advert(
            code, [1], agency=str(code), price=5, latitude=lat, longitude=lon
        )
    assert collect_tuples(queued_pairs(spark, builder.write(tmp_path)), *PAIR) == [
        ("0", "1"),
        ("2", "3"),
    ]
