"""Tests that compare the approximate jobs with exact results."""

import random

import numpy as np
import pytest

from homeledger.columns import CODE, DATE
from homeledger.history.reach import (
    approx_distinct_adverts,
    build_daily_sketches,
    estimate_distinct_by_period,
)
from homeledger.matching.descriptions import similar_descriptions
from tests.compare import run_sql, collect_tuples
from tests.markets import SourceTableBuilder


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward, data_dir):
    return awkward if request.param == "awkward" else f"{data_dir}/sf0.01"


def index_by_key(table, key_length):
    return {
        tuple(row.values())[:key_length]: tuple(row.values())[key_length:]
        for row in table.to_pylist()
    }


def test_distinct_counts_are_within_five_percent(spark, folder):
    query = """-- uses: snapshots
        SELECT coalesce(grain, 'all'), date_trunc(grain, dlt_scrape_date)::DATE, operation,
               count(*), count(DISTINCT property_code)
        FROM snapshots, unnest(['day', 'week', 'month', NULL]) grains(grain)
        WHERE property_code IS NOT NULL GROUP BY ALL
    """
    exact_counts = index_by_key(run_sql(folder, query), 3)
    assert index_by_key(approx_distinct_adverts(spark, folder).toArrow(), 3) == {
        key: (n_rows, pytest.approx(n_codes, rel=0.05, abs=2))
        for key, (n_rows, n_codes) in exact_counts.items()
    }


def test_sketches_stay_small_and_accurate_for_a_million_adverts(spark):
    snapshots = spark.range(2_000_000).selectExpr(
        f"string(id DIV 2) AS {CODE}",
        f"DATE '2024-01-01' + int(id % 3) AS {DATE}",
        "'sale' AS operation",
    )
    sketches = build_daily_sketches(snapshots)
    assert all(len(sketch) < 17_000 for (sketch,) in collect_tuples(sketches, "codes"))
    overall = estimate_distinct_by_period(sketches).filter("grain = 'all'").first()
    assert overall.adverts == pytest.approx(1_000_000, rel=0.03)


def test_similar_descriptions_finds_pairs_at_threshold_and_compares_full_text(
    spark, tmp_path
):
    rng = random.Random(0)
    builder = SourceTableBuilder()

    def random_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    for code in range(1000, 1400, 2):
        words = random_words(52)
        builder.advert(code, [1], description=" ".join(words))
        builder.advert(code + 1, [1], description=" ".join(words[:42]))
    shared_prefix = random_words(3000)
    for code in (1, 2):
        builder.advert(
            code, [1], description=" ".join(shared_prefix + random_words(1000))
        )
    similarities = collect_tuples(
        similar_descriptions(spark, builder.write(tmp_path)), "similarity"
    )
    assert set(similarities) == {(0.8,)} and len(similarities) >= 195
