"""Relationships between agencies, based on shared homes and phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP, PHONE
from homeledger.functions.adverts import NULL_PLACEHOLDER, agency
from homeledger.operators.graph import overlap_components
from homeledger.operators.sets import count_over_group, pairs_by_set
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def agency_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the homes shared by each pair of agencies, and how often each agency listed first.

    Each duplicate group is reduced to its distinct agencies before pairing, so the number of pairs
    does not depend on its advert count.
    """
    market = Market.open(spark, source)
    agency_homes = (
        market.earliest(agency())
        .filter(F.col("agency") != NULL_PLACEHOLDER)
        .join(market.members, CODE)
        .groupBy(GROUP, "agency")
        .agg(F.min(DATE).alias("start"))
    )
    agency_homes = materialize(
        count_over_group(materialize(agency_homes), "agency", "homes")
    )
    intersection_size = F.count("*")
    union_size = F.col("first_homes") + F.col("second_homes") - intersection_size
    return (
        pairs_by_set(agency_homes, "agency", GROUP)
        .groupBy("first_agency", "second_agency", "first_homes", "second_homes")
        .agg(
            intersection_size.alias("shared_homes"),
            F.count_if(F.col("first_start") < F.col("second_start")).alias(
                "first_earlier"
            ),
            F.count_if(F.col("second_start") < F.col("first_start")).alias(
                "second_earlier"
            ),
            (intersection_size / union_size).alias("overlap"),
        )
        .drop("first_homes", "second_homes")
        .withColumnsRenamed({"first_agency": "agency_1", "second_agency": "agency_2"})
    )


def agency_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster agency names that share phone numbers.

    Each cluster is a single business that matching treats as separate agencies.
    """
    phone = F.nullif(F.col(PHONE), F.lit("")).alias("phone")
    snapshots = Market.open(spark, source).snapshots(agency(), phone)
    agency_snapshots = snapshots.filter(~F.col("agency").isin("", NULL_PLACEHOLDER))
    agency_phones = materialize(agency_snapshots.select("phone", "agency").distinct())
    components = overlap_components(agency_phones.dropna()).select(
        "agency", "component"
    )
    networks = (
        components.union(agency_phones.select("agency", "agency"))
        .groupBy("agency")
        .agg(F.min("component").alias("network"))
    )
    return count_over_group(materialize(networks), "network", "agencies")
