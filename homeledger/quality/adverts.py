"""Row-level data quality checks for adverts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PARENT_ID, POSITION, ROW_ID
from homeledger.functions.adverts import asking_price, default_if_null, positive_or_null
from homeledger.functions.geo import is_valid_position
from homeledger.operators.joins import join_null_safe, flag_presence
from homeledger.operators.ranking import drop_copies
from homeledger.operators.wide import ROW_ADDRESS_COLUMNS, WideRows
from homeledger.plans.market import ADVERT_KEYS, Market, Source
from homeledger.plans.snapshots import keep_winners, get_page_loads
from homeledger.sources.schemas import ADVERTS
from homeledger.sources.scratch import materialize


def broken_rules() -> Column:
    """Return the names of the validation rules a row violates. Requires a ``dated`` column."""
    is_null_island = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    rules = {
        "no_code": F.col(CODE).isNull(),
        "bad_price": asking_price().isNull(),
        "bad_size": positive_or_null("size").isNull(),
        "bad_position": default_if_null(~is_valid_position() | is_null_island, True),
        "undated": ~F.col("dated"),
    }
    violations = [
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return F.array_remove(F.array(*violations), "")


def validate_adverts(spark: SparkSession, source: Source) -> DataFrame:
    """Split deduplicated raw rows into clean and quarantine tables and return each violation.

    The rules catch rows that would break date assignment, matching or price reports. Quarantined
    rows keep all columns and their violated rules, so they can be repaired and reloaded.
    """
    market = Market.open(spark, source)
    adverts = WideRows.of(
        market.staged("adverts"), *ADVERT_KEYS, "price", "size", *POSITION
    )
    dated_df = flag_presence(adverts.keys, market.dated_pages, [PARENT_ID], "dated")
    checked_df = dated_df.select(
        ROW_ID, *ROW_ADDRESS_COLUMNS, broken_rules().alias("broken_rules")
    )
    checked_df = checked_df.withColumn("clean", F.size("broken_rules") == 0)
    checked_df = materialize(drop_copies(checked_df, [ROW_ID, "clean"]).drop(ROW_ID))
    valid_df = checked_df.filter("clean").drop("clean", "broken_rules")
    invalid_df = checked_df.filter(~F.col("clean")).drop("clean")
    market.table("quality", "clean_adverts").replace(adverts.whole(valid_df))
    quarantine_table = market.table("quality", "quarantined_adverts")
    quarantined_df = quarantine_table.replace(adverts.whole(invalid_df)).read()
    return quarantined_df.select(ROW_ID, F.explode("broken_rules").alias("rule"), CODE)


def advert_lineage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each raw advert row as kept, superseded, or missing its page, load or date."""
    market = Market.open(spark, source)
    grouped_adverts = market.staged("adverts").groupBy(ROW_ID, CODE, PARENT_ID)
    loads_df = (
        market.staged("loads").groupBy(LOAD_ID).agg(F.count(DATE).alias("load_dates"))
    )
    snapshots_df = (
        market.snapshots(ROW_ID)
        .groupBy(ROW_ID)
        .agg(F.count("*").alias("snapshot_rows"))
    )
    lineage_status = (
        F.when(F.col(LOAD_ID).isNull(), "no_page")
        .when(F.col("load_dates").isNull(), "no_load")
        .when(F.col("load_dates") == 0, "no_date")
        .when(F.col("snapshot_rows") > 0, "kept")
        .otherwise("superseded")
    )
    advert_loads_df = grouped_adverts.agg(F.count("*").alias("copies")).join(
        get_page_loads(market.staged("result_pages")).distinct(), PARENT_ID, "left"
    )
    return (
        join_null_safe(advert_loads_df, loads_df, [LOAD_ID])
        .join(snapshots_df, ROW_ID, "left")
        .fillna({"snapshot_rows": 0})
        .select(
            ROW_ID,
            CODE,
            LOAD_ID,
            "copies",
            "snapshot_rows",
            lineage_status.alias("fate"),
        )
    )


def same_day_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report conflicting same-day sightings of an advert and the price kept by deduplication.

    Sightings are compared on price, size and description.
    """
    market = Market.open(spark, source)
    keys = [DATE, CODE]
    sightings_df = market.sightings.filter(F.col(CODE).isNotNull())
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    compare_cols = [F.col(name) for name in ("price", "size", "description")]
    content_hash = F.xxhash64(
        *compare_cols, *(column.isNull() for column in compare_cols)
    )
    hash_df = market.sighted(content_hash.alias("content")).filter(
        F.col(CODE).isNotNull()
    )
    flag_df = hash_df.groupBy(*keys).agg(
        (F.min("content") != F.max("content")).alias("disputed")
    )
    df = join_null_safe(
        sightings_df, materialize(flag_df.filter("disputed")), keys, "left_semi"
    )
    df = materialize(df.select(*keys, LOAD_ID, ROW_ID, "price").distinct())
    summary_df = df.groupBy(*keys).agg(
        F.count("*").alias("sightings"),
        F.count_distinct(LOAD_ID).alias("load_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    deduplicated_df = keep_winners(df).select(*keys, F.col("price").alias("kept_price"))
    return summary_df.join(deduplicated_df, keys)


def column_fill_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and blanks per advert column and date, flagging changes to or from all-null.

    Each row is first encoded as one character per column to avoid shuffling advert content.
    """
    fill_codes_sql = ", ".join(
        f"CASE WHEN `{name}` IS NULL THEN 'n'"
        + (f" WHEN trim(`{name}`) = '' THEN 'b'" if dtype == "string" else "")
        + " ELSE 'f' END"
        for name, dtype in ADVERTS.items()
    )
    df = Market.open(spark, source).snapshots(
        F.expr(f"concat({fill_codes_sql}) AS pattern")
    )
    fill_code = F.substring("pattern", F.col("place") + 1, 1)
    fill_counts_df = (
        df.groupBy(DATE, "pattern")
        .count()
        .select("*", F.posexplode(F.lit(list(ADVERTS))).alias("place", "column_name"))
        .groupBy(DATE, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(fill_code == "n", F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(fill_code == "b", F.col("count")).otherwise(0)).alias(
                "blank_count"
            ),
        )
    )
    has_values = F.col("null_count") < F.col("row_count")
    had_values = F.lag(has_values).over(Window.partitionBy("column_name").orderBy(DATE))
    change = F.when(has_values & ~had_values, "appeared").when(
        ~has_values & had_values, "vanished"
    )
    return fill_counts_df.withColumn("change", change)
