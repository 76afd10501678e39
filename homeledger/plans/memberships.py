"""Apply duplicate group memberships and "different homes" verdicts to adverts and pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.columns import CODE, FIRST, GROUP, PAIR, SECOND
from homeledger.functions.adverts import default_if_null
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.series import Calendar
from homeledger.operators.sets import shared_sets

MEMBER = "duplicate_property_code"


def group_members(memberships: DataFrame) -> DataFrame:
    """Return the distinct non-null (code, group) pairs."""
    return memberships.select(CODE, GROUP).dropna().distinct()


def with_home_id(adverts: DataFrame, members: DataFrame) -> DataFrame:
    """Drop null codes and add ``home_id``: ``g<group>`` (one row per group), else ``a<code>``."""
    home_id = F.coalesce(F.concat(F.lit("g"), GROUP), F.concat(F.lit("a"), CODE))
    with_groups = adverts.filter(F.col(CODE).isNotNull()).join(members, CODE, "left")
    return with_groups.select(home_id.alias("home_id"), *adverts.columns)


def normalize_pairs(verdicts: DataFrame) -> DataFrame:
    """Deduplicate pairs verified as different homes, lower code first, for use in equi-joins."""
    code_1 = F.col("property_code_1")
    code_2 = F.col("property_code_2")
    return (
        verdicts.filter(code_1 != code_2)
        .select(
            F.least(code_1, code_2).alias(FIRST),
            F.greatest(code_1, code_2).alias(SECOND),
        )
        .distinct()
    )


def with_status(
    memberships: DataFrame, spans: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return every membership row with its advert's live flag and first and last scrape dates."""
    return join_null_safe(memberships, spans, [CODE]).select(
        "ID",
        F.col(CODE).alias(MEMBER),
        GROUP,
        default_if_null(F.col("last_date") == calendar.last, False).alias(
            "advert_live"
        ),
        F.col("first_date").alias("first_scrape_date"),
        F.col("last_date").alias("latest_scrape_date"),
    )


def exclude_distinct_pairs(pairs: DataFrame, verified_distinct: DataFrame) -> DataFrame:
    """Exclude pairs verified as different homes."""
    return pairs.join(verified_distinct, list(PAIR), "left_anti")


def exclude_same_group(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Exclude pairs whose adverts share a group. ``pairs`` is read twice."""
    return pairs.join(
        shared_sets(pairs.select(*PAIR), members), list(PAIR), "left_anti"
    )


def with_verdict(
    pairs: DataFrame, members: DataFrame, verified_distinct: DataFrame
) -> DataFrame:
    """Add ``verdict``: same, distinct, conflict if both, else open. ``pairs`` is read twice."""
    flagged = flag_presence(
        pairs, shared_sets(pairs.select(*PAIR), members), PAIR, "same"
    )
    flagged = flag_presence(flagged, verified_distinct, PAIR, "different")
    verdict = (
        F.when(F.col("same") & F.col("different"), "conflict")
        .when(F.col("same"), "same")
        .when(F.col("different"), "distinct")
        .otherwise("open")
    )
    return flagged.select(*pairs.columns, verdict.alias("verdict"))
