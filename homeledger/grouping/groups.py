"""Duplicate pairs and merged groups derived from the known duplicate groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, GROUP
from homeledger.operators.graph import overlap_components
from homeledger.operators.joins import join_null_safe
from homeledger.operators.sets import pairs_by_set
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def pairs_within_group(spark: SparkSession, source: Source) -> DataFrame:
    """List every pair of known duplicate adverts, in both orders, with the groups they share.

    The output is quadratic in group size. No other job depends on it.
    """
    first_col = f"first_{CODE}"
    second_col = f"second_{CODE}"
    symmetric_pairs = F.stack(F.lit(2), first_col, second_col, second_col, first_col)
    return (
        pairs_by_set(Market.open(spark, source).members, CODE, GROUP)
        .groupBy(first_col, second_col)
        .agg(F.min(GROUP).alias(GROUP), F.count("*").alias("shared_groups"))
        .select(
            symmetric_pairs.alias("property_code_1", "property_code_2"),
            GROUP,
            "shared_groups",
        )
    )


def merge_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping groups transitively, so that each advert belongs to one home."""
    components = materialize(overlap_components(Market.open(spark, source).members))
    component_sizes = components.groupBy("component").agg(
        F.count_distinct(CODE).alias("codes"),
        F.count_distinct(GROUP).alias("merged_groups"),
    )
    homes = join_null_safe(
        components.select(CODE, "component").distinct(), component_sizes, ["component"]
    )
    return homes.withColumnRenamed("component", "merged_group_id")
