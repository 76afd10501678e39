"""The stock of unique homes: snapshots deduplicated to one advert per duplicate group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP
from homeledger.functions.adverts import NULL_PLACEHOLDER, default_if_null
from homeledger.operators.joins import exclude_not_in, tiled_join, union_all
from homeledger.operators.ranking import (
    MAX_UNCHUNKED_COPIES,
    drop_copies,
    keep_one_per_key,
    repeat_rows,
)
from homeledger.operators.wide import WideRows
from homeledger.plans.memberships import MEMBER, with_home_id
from homeledger.sources.scratch import materialize


def group_leaders(present_members: DataFrame) -> DataFrame:
    """Return the member with the lowest code among those present, for each group and date."""
    return keep_one_per_key(present_members.dropna(subset=GROUP), [GROUP, DATE], [CODE])


def _count_member_copies(snapshot_keys: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count a member's daily stock rows: one per group it represents and per null-group row."""
    member_groups = memberships.groupBy(CODE, GROUP).agg(
        F.count_if(F.col(GROUP).isNull()).alias("copies")
    )
    present_members = snapshot_keys.join(member_groups, CODE)
    representatives = group_leaders(present_members).withColumn("copies", F.lit(1))
    return (
        present_members.unionByName(representatives)
        .groupBy(CODE, DATE)
        .agg(F.sum("copies").alias("copies"))
    )


def daily_stock(
    snapshots: WideRows, snapshot_keys: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return every ungrouped snapshot, plus one representative snapshot per group and date.

    Rows are selected using ``snapshot_keys`` (code and date only), so that the wide rows are read
    only afterwards. Only rows with very many copies are redistributed across tasks.
    """
    copy_overrides = materialize(
        _count_member_copies(snapshot_keys, memberships).filter(F.col("copies") != 1)
    )
    (max_copies,) = copy_overrides.agg(default_if_null(F.max("copies"), 1)).first()
    copy_counts = snapshots.keys.join(copy_overrides, [CODE, DATE], "left").fillna(
        {"copies": 1}
    )
    low_fanout = snapshots.whole(
        copy_counts.filter(F.col("copies").between(1, MAX_UNCHUNKED_COPIES))
    )
    homes = repeat_rows(low_fanout, "copies", MAX_UNCHUNKED_COPIES)
    if max_copies <= MAX_UNCHUNKED_COPIES:
        return homes
    high_fanout = snapshots.whole(
        copy_counts.filter(F.col("copies") > MAX_UNCHUNKED_COPIES)
    )
    return homes.unionByName(repeat_rows(high_fanout, "copies"))


def get_duplicate_snapshot_keys(
    snapshot_keys: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the code and date of snapshots excluded from the stock as duplicate adverts."""
    return (
        _count_member_copies(snapshot_keys, memberships)
        .filter(F.col("copies") == 0)
        .drop("copies")
    )


def distinct_stock(snapshots: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the distinct ``daily_stock`` rows with a code, in a single pass for narrow rows."""
    home_snapshots = with_home_id(snapshots, memberships.select(CODE, GROUP).distinct())
    representatives = keep_one_per_key(home_snapshots, ["home_id", DATE], [CODE])
    return drop_copies(representatives.drop("home_id"), [CODE, DATE])


def group_representatives(membership_status: DataFrame) -> DataFrame:
    """Return each group's highest code and membership count, overall and for live adverts."""
    is_live = F.col("advert_live")
    return membership_status.groupBy(GROUP).agg(
        F.max(MEMBER).alias("top_code"),
        F.count("*").alias("all_time_listings"),
        F.max(F.when(is_live, F.col(MEMBER))).alias("live_top_code"),
        F.count_if(is_live).alias("live_listings"),
    )


def hidden_members(
    membership_status: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the member codes that do not represent any group.

    As with SQL ``NOT IN``, the result is empty if any group has only null codes.
    """
    codes = membership_status.select(MEMBER).dropna().distinct()
    return exclude_not_in(codes, MEMBER, representatives.select("top_code"))


def latest_stock(live_adverts: DataFrame, membership_status: DataFrame) -> DataFrame:
    """Return live adverts that are ungrouped or represent a group, with its listing counts.

    A group is represented by its all-time highest code, so it is excluded once that advert is no
    longer live.
    """
    groups = materialize(group_representatives(membership_status))
    visible_adverts = exclude_not_in(
        live_adverts, CODE, materialize(hidden_members(membership_status, groups))
    )
    return visible_adverts.join(_listing_counts(groups), CODE, "left").select(
        *live_adverts.columns,
        default_if_null(GROUP, NULL_PLACEHOLDER).alias(GROUP),
        default_if_null("live_listings", 1).alias("live_listings"),
        default_if_null("all_time_listings", 1).alias("all_time_listings"),
    )


def _listing_counts(groups: DataFrame) -> DataFrame:
    """Left join live counts, keyed by ``live_top_code``, to all-time counts by ``top_code``."""
    live_counts = groups.select(
        F.col("live_top_code").alias(CODE), GROUP, "live_listings"
    )
    all_time_counts = groups.select(F.col("top_code").alias(CODE), "all_time_listings")
    unmatched = live_counts.dropna(subset=CODE).join(all_time_counts, CODE, "left_anti")
    return union_all([tiled_join(live_counts, all_time_counts, [CODE]), unmatched])
