"""Duplicate matching, and the review queue of candidate pairs that have no verdict yet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.columns import AGENCY, CODE, FIRST, GROUP, PAIR, POSITION, SECOND
from homeledger.functions.adverts import agency
from homeledger.functions.geo import Grid, is_valid_position, normalize_position
from homeledger.operators.joins import (
    join_null_safe,
    flag_presence,
    find_hot_keys,
    union_all,
)
from homeledger.operators.ranking import keep_one_per_key
from homeledger.operators.sets import largest_set
from homeledger.operators.spatial import (
    DENSE_CELL_ROWS,
    nearby_join_preaggregated,
    nearby_join,
)
from homeledger.plans.memberships import exclude_distinct_pairs, exclude_same_group
from homeledger.sources.scratch import materialize

MAX_MATCH_KM = 1.0
MATCH_COLUMNS = ("price", AGENCY, *POSITION)
PAIR_GROUP_COLUMNS = ("first_duplicate_group_id", "second_duplicate_group_id")

_FIRST_CODE = f"first_{CODE}"
_SECOND_CODE = f"second_{CODE}"


def get_matchable_adverts(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots eligible for matching, with ``agency`` filled in for private sellers."""
    eligible = snapshots.dropna(subset=[CODE, "price"]).filter(is_valid_position())
    return eligible.select("*", agency()).drop(AGENCY)


def find_matching_pairs(
    adverts: DataFrame,
    max_km: float = MAX_MATCH_KM,
    equal_on: Sequence[str] = (),
    differ_on: Sequence[str] = (),
) -> DataFrame:
    """Find pairs of nearby adverts with the same price and different agencies.

    ``adverts`` should be the materialized output of ``get_matchable_adverts``.
    """
    renames = {_FIRST_CODE: FIRST, _SECOND_CODE: SECOND}
    return nearby_join(
        adverts,
        adverts,
        max_km,
        equal_on=["price", *equal_on],
        differ_on=["agency", *differ_on],
        condition=F.col(_FIRST_CODE) < F.col(_SECOND_CODE),
    ).withColumnsRenamed(renames)


def review_queue(
    live_adverts: DataFrame,
    memberships: DataFrame,
    distinct_pairs: DataFrame,
    crowd_rows: int = DENSE_CELL_ROWS,
) -> DataFrame:
    """Return the matching pairs of ``live_adverts`` that no verdict covers, deduplicated by group.

    Out-of-range coordinates are normalized. Each advert's largest group is part of the join
    condition, which avoids generating pairs within a group only to filter them out. For skewed
    prices, only the pairs that could remain after deduplication are generated.
    """
    groups = materialize(memberships.select(CODE, GROUP).distinct())
    members = groups.dropna()
    matchable = get_matchable_adverts(
        live_adverts.withColumns(normalize_position())
    ).select(CODE, "price", "agency", *POSITION)
    adverts = materialize(join_null_safe(matchable, largest_set(members), [CODE]))

    cells = adverts.select("price", Grid(MAX_MATCH_KM).cell().alias("cell"))
    skewed_prices = (
        find_hot_keys(cells, cells.columns, crowd_rows).select("price").distinct()
    )
    pairs = []
    if not skewed_prices.isEmpty():
        skewed_adverts = join_null_safe(adverts, skewed_prices, ["price"], "left_semi")
        pairs.append(
            _generate_candidate_pairs(
                skewed_adverts, groups, distinct_pairs, crowd_rows
            )
        )
        adverts = join_null_safe(adverts, skewed_prices, ["price"], "left_anti")
    pairs.append(find_matching_pairs(adverts, differ_on=[GROUP]).select(*PAIR))

    cross_group_pairs = exclude_same_group(materialize(union_all(pairs)), members)
    pending_pairs = exclude_distinct_pairs(cross_group_pairs, distinct_pairs)
    return deduplicate_pairs_by_group(
        materialize(_with_pair_groups(pending_pairs, groups))
    )


def deduplicate_pairs_by_group(grouped_pairs: DataFrame) -> DataFrame:
    """Keep one pair per group and side, since one verdict usually resolves the group's other pairs.

    All pairs of two ungrouped adverts are kept. The input is read three times.
    """
    order_by = [*PAIR, *PAIR_GROUP_COLUMNS]
    result = grouped_pairs.filter(F.coalesce(*PAIR_GROUP_COLUMNS).isNull())
    for group_column in PAIR_GROUP_COLUMNS:
        result = result.unionByName(
            keep_one_per_key(grouped_pairs, [group_column], order_by)
        )
    return result.distinct()


def _with_pair_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add both adverts' group ids (null if ungrouped), one row per pair and group combination."""
    for code_column, group_column in zip(PAIR, PAIR_GROUP_COLUMNS, strict=True):
        pairs = pairs.join(groups.toDF(code_column, group_column), code_column, "left")
    return pairs.select(*PAIR, *PAIR_GROUP_COLUMNS)


def _generate_candidate_pairs(
    adverts: DataFrame, groups: DataFrame, distinct_pairs: DataFrame, crowd_rows: int
) -> DataFrame:
    """Generate a pruned set of matching pairs that covers the queue. It may contain duplicates.

    Pairs are fully enumerated only if both adverts are ungrouped, since those are all kept, or if
    a verdict may exclude them: both appear in ``distinct_pairs``, or one is in multiple groups.
    """
    reviewed_codes = distinct_pairs.select(F.explode(F.array(*PAIR)).alias(CODE))
    adverts = flag_presence(
        adverts, find_hot_keys(groups, [CODE], 1), [CODE], "several"
    )
    adverts = materialize(flag_presence(adverts, reviewed_codes, [CODE], "judged"))
    at_most_one_group = adverts.filter(~F.col("several")).drop("several")

    roles = F.array(
        F.when(F.col("judged"), "judged"), F.when(F.col(GROUP).isNull(), "ungrouped")
    )
    by_role = at_most_one_group.withColumn("role", F.explode(F.array_compact(roles)))
    same_role_pairs = find_matching_pairs(
        by_role, equal_on=["role"], differ_on=[GROUP]
    ).select(*PAIR)
    sorted_codes = F.least(_FIRST_CODE, _SECOND_CODE), F.greatest(
        _FIRST_CODE, _SECOND_CODE
    )
    multi_group_pairs = (
        _join_on_match_rule(adverts.filter("several"), adverts)
        .select(*sorted_codes)
        .toDF(*PAIR)
    )
    return union_all(
        [
            same_role_pairs,
            multi_group_pairs,
            _find_top_group_candidates(at_most_one_group, crowd_rows),
        ]
    )


def _find_top_group_candidates(adverts: DataFrame, crowd_rows: int) -> DataFrame:
    """Among pairs that cannot have a verdict, find those that may rank first per group and side.

    A pre-aggregated join computes only the minimum and maximum matching code for each advert. On
    the second side, a group's top pair uses a member's minimum match. On the first side, it uses
    the lowest member code that has a higher match, so only that member's matches are searched.
    """

    def merge_bounds(column: str) -> Column:
        return F.struct(
            F.min(f"{column}.least").alias("least"),
            F.max(f"{column}.most").alias("most"),
        )

    not_both_reviewed = ~(F.col("first_judged") & F.col("second_judged"))
    not_same_group = F.expr(f"(first_{GROUP} = second_{GROUP}) IS NOT TRUE")
    is_pending = (
        F.expr("first_agency <> second_agency") & not_same_group & not_both_reviewed
    )
    initial_bounds = F.struct(F.col(CODE).alias("least"), F.col(CODE).alias("most"))
    candidates = adverts.withColumn("value", initial_bounds).drop(CODE)
    match_bounds = materialize(
        nearby_join_preaggregated(
            adverts,
            candidates,
            MAX_MATCH_KM,
            merge_bounds,
            ["price"],
            is_pending,
            crowd_rows,
        )
        .groupBy(_FIRST_CODE, f"first_{GROUP}")
        .agg(merge_bounds("second_value").alias("partner"))
    )
    code = F.col(_FIRST_CODE)
    second_side_pairs = match_bounds.filter(F.col("partner.least") < code).select(
        "partner.least", code
    )
    first_side_groups = match_bounds.filter(F.col("partner.most") > code).groupBy(
        f"first_{GROUP}"
    )
    lowest_members = adverts.join(
        first_side_groups.agg(F.min(code).alias(CODE)), CODE, "left_semi"
    )
    first_side_pairs = _join_on_match_rule(materialize(lowest_members), adverts).filter(
        not_both_reviewed & (code < F.col(_SECOND_CODE))
    )
    return (
        first_side_pairs.groupBy(code)
        .agg(F.min(_SECOND_CODE))
        .union(second_side_pairs)
        .toDF(*PAIR)
    )


def _join_on_match_rule(first: DataFrame, second: DataFrame) -> DataFrame:
    return nearby_join(
        first, second, MAX_MATCH_KM, equal_on=["price"], differ_on=["agency", GROUP]
    )
