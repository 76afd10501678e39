"""Data quality checks for the duplicate-group feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE, GROUP
from homeledger.operators.joins import flag_presence
from homeledger.operators.sets import count_over_group
from homeledger.plans.market import Market, Source
from homeledger.sources.scratch import materialize


def membership_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return memberships that distort the reports, with one row per membership and anomaly."""
    market = Market.open(spark, source)
    memberships_df = materialize(
        market.memberships.groupBy(CODE, GROUP).agg(
            F.count("*").alias("membership_rows")
        )
    )
    has_null_key = F.col(CODE).isNull() | F.col(GROUP).isNull()
    non_null_df = count_over_group(memberships_df.filter(~has_null_key), CODE, "groups")
    non_null_df = count_over_group(non_null_df, GROUP, "codes")
    non_null_df = flag_presence(non_null_df, market.sightings, [CODE], "scraped")
    anomalies = F.array(
        F.when(F.col("membership_rows") > 1, "repeated"),
        F.when(F.col("groups") > 1, "several_groups"),
        F.when(~F.col("scraped"), "never_scraped"),
        F.when(F.col("codes") == 1, "lone_member"),
    )
    anomalies_df = non_null_df.withColumn("problem", F.explode(anomalies)).dropna(
        subset="problem"
    )
    null_keys_df = memberships_df.filter(has_null_key).withColumn(
        "problem", F.lit("blank")
    )
    return anomalies_df.select(CODE, GROUP, "problem", "membership_rows").unionByName(
        null_keys_df
    )
