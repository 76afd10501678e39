import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homeledger.operators.joins import (
    join_null_safe,
    exclude_not_in,
    flag_presence,
    tiled_join,
)
from homeledger.operators.quantiles import medians, quantiles
from homeledger.operators.ranking import (
    keep_one_per_key,
    number_rows,
    repeat_rows,
    top_per_key,
)
from homeledger.operators.sets import (
    count_over_group,
    pairs_by_set,
    pairs_in_several_sets,
    shared_sets,
    with_largest_set,
)
from homeledger.sources.scratch import materialize
from tests.compare import get_query_plan, table, collect_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_null_keys_match_in_join_null_safe_but_not_in_flag_presence(spark):
    df = table(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = table(spark, [("a", 1), (None, 2)], "key string, fact long")
    assert collect_tuples(join_null_safe(df, lookup_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]
    flagged_df = flag_presence(df, lookup_df.union(lookup_df), ["key"], "known")
    assert collect_tuples(flagged_df) == [(None, False), ("a", True), ("b", False)]


def test_count_over_group_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) id", "if(id % 3 = 0, 0, id) key"
    )
    counted_df = count_over_group(materialize(df), "key", "size")
    assert Counter(counted_df.toArrow()["size"].to_pylist()) == {
        1: 60_000,
        30_000: 30_000,
    }
    assert "skew=true" in get_query_plan(counted_df)


@pytest.mark.parametrize("keys", [[], ["a"], ["a", None], [None]])
def test_exclude_not_in_matches_sql(spark, keys):
    df = table(spark, [("a",), ("b",), (None,)], "key string")
    excluded_keys_df = table(spark, [(key,) for key in keys], "listed string")
    query = "SELECT * FROM {rows} WHERE key NOT IN (SELECT listed FROM {listed})"
    expected_df = spark.sql(query, rows=df, listed=excluded_keys_df)
    assert collect_tuples(
        exclude_not_in(df, "key", excluded_keys_df)
    ) == collect_tuples(expected_df)


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, configure
):
    configure(NO_PARTITION_COALESCING)
    keys = ["hot"] * 60 + ["cold"] * 2 + [None] * 20
    left_df = table(
        spark, [(key, n // 2) for n, key in enumerate(keys)], "key string, a long"
    )
    right_df = table(
        spark, [(key, n) for n, key in enumerate([*keys, "lone"])], "key string, b long"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=5)
    assert collect_tuples(joined_df) == collect_tuples(left_df.join(right_df, "key"))
    partition_sizes = Counter(collect_tuples(joined_df, F.spark_partition_id()))
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes.values()) < 0.4 * partition_sizes.total()
    )


def test_per_key_limit_is_applied_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("nullif(id % 2, 0) AS key", "id")
    top_df = top_per_key(df, ["key"], [F.desc("id")], 2)
    deduplicated_df = keep_one_per_key(df, ["key"], ["id"])
    assert all(
        ", Partial" in get_query_plan(result_df)
        for result_df in (top_df, deduplicated_df)
    )
    assert collect_tuples(top_df) == [
        (None, 96, 2),
        (None, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert collect_tuples(deduplicated_df) == [(None, 0), (1, 1)]


def test_rows_are_numbered_across_partitions(spark, configure):
    configure(NO_PARTITION_COALESCING)
    df = spark.range(0, 500, 1, 3).selectExpr("nullif(id * 7 % 5, 0) AS size", "id")
    numbered_rows = collect_tuples(number_rows(df, ["size", "id"], "place"))
    assert numbered_rows == [
        (row_number, *row) for row_number, row in enumerate(collect_tuples(df), 1)
    ]


def test_repeat_rows_supports_arbitrary_counts(spark):
    counts = [0, 1, 3, 10_000, 25_001]
    repeated_df = repeat_rows(
        table(spark, [(n, n) for n in counts], "n long, copies long"), "copies"
    )
    assert collect_tuples(repeated_df.groupBy("n").count()) == [
        (n, n) for n in counts[1:]
    ]


@pytest.mark.parametrize(("most", "shuffles"), [(3, 0), (5_000, 1)])
def test_repeat_rows_skips_shuffle_when_upper_bound_is_small(spark, most, shuffles):
    df = spark.range(3).withColumn("copies", F.lit([0, 1, most])[F.col("id")])
    repeated_df = repeat_rows(df, "copies", at_most=most)
    assert get_query_plan(repeated_df).count("hashpartitioning") == shuffles
    assert Counter(collect_tuples(repeated_df)) == {(1,): 1, (2,): most}


VALUES = st.one_of(
    st.none(), st.floats(-1e12, 1e12), st.sampled_from([0.0, -0.0, 1000.0, 1000.5])
)


@pytest.mark.parametrize("small_rows", [0, 4])
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), VALUES), min_size=1, max_size=80
    )
)
def test_quantiles_match_numpy(spark, small_rows, rows):
    fractions = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    df = table(spark, rows, "key string, value double")
    quantile_specs = {
        name: (F.col("value"), fraction) for name, fraction in fractions.items()
    }
    quantiles_df = quantiles(df, ["key"], quantile_specs, small_rows)
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    assert {key: values for key, *values in quantiles_df.collect()} == {
        key: pytest.approx(
            list(np.quantile(values, list(fractions.values()))), abs=1e-3
        )
        for key, values in values_by_key.items()
    }


def test_quantiles_are_exact_when_values_fall_in_one_bucket(spark):
    values = [1000 + n * 1e-11 for n in range(3_000)] + [
        1001 - n * 1e-11 for n in range(3_000)
    ]
    fractions = {"least": 0.0, "p10": 0.1, "median": 0.5, "p75": 0.75}
    df = table(
        spark, [(None, value) for value in values * 2], "key string, value double"
    )
    quantile_specs = {
        name: (F.col("value"), fraction) for name, fraction in fractions.items()
    }
    ((_, *actual),) = quantiles(df, ["key"], quantile_specs, small_rows=20).collect()
    assert actual == pytest.approx(
        np.quantile(values, list(fractions.values())), abs=1e-12, rel=0
    )


def test_medians_ignore_nulls_per_column(spark):
    df = table(
        spark, [(1, 1, None), (1, 2, 7), (2, 5, None)], "key long, a double, b double"
    )
    assert collect_tuples(medians(df, ["key"], a=F.col("a"), b=F.col("b"))) == [
        (1, 1.5, 7),
        (2, 5, None),
    ]


def test_set_operators_match_brute_force(spark):
    rng = random.Random(0)
    memberships = {(item, 0) for item in range(20)} | {
        (0, group) for group in range(15)
    }
    memberships = sorted(
        memberships | {(rng.randrange(30), rng.randrange(15)) for _ in range(60)}
    )
    expected = sorted(
        (a, b, set_a)
        for (a, set_a), (b, set_b) in combinations(memberships, 2)
        if set_a == set_b
    )
    memberships_df = table(spark, memberships, "item long, home long")
    all_pairs_df = table(
        spark, list(combinations(range(32), 2)), "one long, other long"
    )

    assert collect_tuples(shared_sets(all_pairs_df, memberships_df)) == expected
    pairs_df = pairs_by_set(memberships_df, "item", "home", tile_rows=4)
    assert collect_tuples(pairs_df, "first_item", "second_item", "home") == expected
    pair_counts = Counter((a, b) for a, b, _ in expected)
    assert count_extra_shared_sets(memberships_df) == {
        pair: n - 1 for pair, n in pair_counts.items() if n > 1
    }


def count_extra_shared_sets(memberships_df):
    """Count each pair's shared sets beyond the first, combining blocks and enumerated pairs."""
    annotated_df = materialize(with_largest_set(memberships_df))
    non_largest = [
        (item, block)
        for item, *block in collect_tuples(annotated_df)
        if block[0] != block[1]
    ]
    block_counts = Counter(
        (a, b)
        for (a, block_a), (b, block_b) in combinations(non_largest, 2)
        if block_a == block_b
    )
    return block_counts + Counter(
        {
            (a, b): n - 1
            for a, b, n in collect_tuples(pairs_in_several_sets(annotated_df))
        }
    )


def test_pair_with_different_largest_sets_is_enumerated(spark):
    sets = {
        0: [1, 10, 11, 12],
        1: [2, 20, 21, 22],
        2: [1, 2],
        3: [1, 2, 20],
        4: [10, 21],
    }
    memberships = [(item, set_id) for set_id, items in sets.items() for item in items]
    assert count_extra_shared_sets(
        table(spark, memberships, "item long, home long")
    ) == {(1, 2): 1, (2, 20): 1}


def test_overlap_of_two_large_sets_enumerates_no_pairs(spark):
    first_df = spark.range(0, 150_000)
    second_df = spark.range(50_000, 190_000)
    memberships_df = first_df.withColumn("home", F.lit(1)).union(
        second_df.withColumn("home", F.lit(2))
    )
    assert pairs_in_several_sets(
        materialize(with_largest_set(memberships_df))
    ).isEmpty()


def test_repeat_rows_spreads_small_group_across_partitions(spark):
    group_df = spark.range(0, 300, 1, 1).withColumn("copies", F.lit(300))
    partition_sizes = collect_tuples(
        repeat_rows(group_df, "copies").groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(partition_sizes)[0] < 300 * 300 / 3
