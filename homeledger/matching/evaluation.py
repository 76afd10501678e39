"""Evaluation of match rule variants against the verdicts received so far.

Pairs within a duplicate group are not enumerated. They are counted per group, minus the pairs in
each overlap with a larger group. The few pairs that this miscounts are enumerated with a correction
weight: other pairs that share multiple groups, and pairs that were also labelled as different,
which are excluded as conflicts.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP, PAIR, POSITION
from homeledger.functions.adverts import default_if_null, price_difference
from homeledger.functions.geo import ROUNDING_MARGIN, pair_distance_km
from homeledger.matching.candidates import find_close_price_pairs
from homeledger.operators.joins import union_all, join_pair_details
from homeledger.operators.sets import pairs_in_several_sets, with_largest_set
from homeledger.plans.market import Market, Source
from homeledger.plans.memberships import with_verdict
from homeledger.plans.review_queue import MATCH_COLUMNS, get_matchable_adverts
from homeledger.sources.scratch import materialize

DISTANCE_THRESHOLDS_KM = (0.25, 0.5, 1.0, 2.0)
PRICE_TOLERANCE_PERCENTS = (0, 2, 5)

_MATCH_FEATURE_COLUMNS = ("first_price", "second_price", "distance_km")
_BLOCK_KEYS = (GROUP, "largest")
_PAIR_COUNT_EXPR = "count * (count - 1) DIV 2"


def match_rule_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the match rule's precision and recall per distance threshold and price tolerance.

    Uses the latest snapshot of each advert.
    """
    market = Market.open(spark, source)
    latest = materialize(market.latest(*MATCH_COLUMNS).drop(DATE))
    members = materialize(market.members.join(latest, CODE, "left_semi"))
    negative_pairs = materialize(
        join_pair_details(market.different, latest.select(CODE), *PAIR)
    )

    conflict_flag = (F.col("verdict") == "conflict").cast("long")
    labelled_pairs = with_verdict(negative_pairs, members, negative_pairs).select(
        *PAIR, (-conflict_flag).alias("same"), (1 - conflict_flag).alias("different")
    )
    memberships = materialize(with_largest_set(members))
    corrections = pairs_in_several_sets(memberships).toDF(*PAIR, "sets")
    corrections = corrections.select(*PAIR, (1 - F.col("sets")).alias("same"))
    explicit_pairs = materialize(union_all([labelled_pairs, corrections]))
    explicit_matches = (
        join_pair_details(explicit_pairs, get_matchable_adverts(latest), *PAIR)
        .filter(F.col("first_agency") != F.col("second_agency"))
        .withColumn("distance_km", pair_distance_km())
        .select(*_MATCH_FEATURE_COLUMNS, "same", "different")
    )
    blocks = _build_signed_blocks(memberships)
    block_sizes = blocks.groupBy(*_BLOCK_KEYS, "sign").count()
    weighted_counts = [
        _build_weighted_group_matches(get_matchable_adverts(latest).join(blocks, CODE)),
        explicit_matches,
        block_sizes.select(
            (F.col("sign") * F.expr(_PAIR_COUNT_EXPR)).alias("all_same")
        ),
        explicit_pairs.select(F.col("same").alias("all_same")),
    ]
    return _score_rules(union_all(weighted_counts))


def _build_signed_blocks(memberships: DataFrame) -> DataFrame:
    """Return the members of each full group with sign +1, and of each overlap with sign -1."""
    full_groups = memberships.withColumns({"largest": F.col(GROUP), "sign": F.lit(1)})
    overlaps = memberships.filter(F.col(GROUP) != F.col("largest")).withColumn(
        "sign", F.lit(-1)
    )
    return full_groups.unionByName(overlaps)


def _build_weighted_group_matches(block_members: DataFrame) -> DataFrame:
    """Return weighted rows that sum to each block's signed pair count under the loosest rule.

    Cross-agency pairs are counted as all pairs minus same-agency pairs. This lets adverts with the
    same price and position be aggregated into one row, however many agencies they come from.
    """
    scopes = F.array(F.lit("all"), F.concat(F.lit("only "), "agency"))
    join_keys = [*_BLOCK_KEYS, "sign", "scope"]
    advert_counts = materialize(
        block_members.withColumn("scope", F.explode(scopes))
        .groupBy(*join_keys, "price", *POSITION)
        .agg(F.min(CODE).alias(CODE), F.count("*").alias("count"))
    )
    tolerance_percent = max(PRICE_TOLERANCE_PERCENTS) * ROUNDING_MARGIN
    cross_pairs = find_close_price_pairs(
        advert_counts, tolerance_percent, max(DISTANCE_THRESHOLDS_KM), join_keys
    )
    cross_pairs = cross_pairs.select(
        *_MATCH_FEATURE_COLUMNS,
        *join_keys,
        F.expr("first_count * second_count AS pairs")
    )
    exact_pairs = advert_counts.select(
        "price", "price", F.lit(0.0), *join_keys, F.expr(_PAIR_COUNT_EXPR)
    )
    sign = F.col("sign") * F.when(F.col("scope") == "all", 1).otherwise(-1)
    return cross_pairs.union(exact_pairs).select(
        *_MATCH_FEATURE_COLUMNS, (sign * F.col("pairs")).alias("same")
    )


def _score_rules(weighted_counts: DataFrame) -> DataFrame:
    def sum_weights(weight: Column | str) -> Column:
        return default_if_null(F.sum(weight), 0)

    def score_rule(max_km: float, tolerance_percent: int) -> Column:
        max_price = F.greatest("first_price", "second_price")
        within_tolerance = (
            100 * F.abs(price_difference()) <= tolerance_percent * max_price
        )
        is_match = (F.col("distance_km") < max_km) & within_tolerance
        true_positives = sum_weights(F.when(is_match, F.col("same")))
        false_positives = sum_weights(F.when(is_match, F.col("different")))
        return F.struct(
            F.lit(max_km).alias("max_km"),
            F.lit(tolerance_percent).cast("long").alias("price_percent"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            (sum_weights("all_same") - true_positives).alias("false_negatives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            F.try_divide(true_positives, sum_weights("all_same")).alias("recall"),
        )

    scores = [
        score_rule(*rule)
        for rule in product(DISTANCE_THRESHOLDS_KM, PRICE_TOLERANCE_PERCENTS)
    ]
    return weighted_counts.agg(F.array(*scores).alias("scores")).select(
        F.inline("scores")
    )
