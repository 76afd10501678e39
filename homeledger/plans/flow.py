"""Market flow: classify first and last observations as additions or removals of unique homes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, GROUP
from homeledger.functions.adverts import default_if_null
from homeledger.operators.joins import join_null_safe
from homeledger.operators.series import Calendar, count_by_date, fill_date_spine
from homeledger.plans.memberships import MEMBER, with_status
from homeledger.sources.scratch import materialize

EVENT_COLUMNS = ("price", "size", "rooms", "bathrooms", "price_by_area")


def group_histories(status: DataFrame) -> DataFrame:
    """Return each group's membership row count, first date, and all-scraped and none-live flags."""
    return (
        status.dropna(subset=GROUP)
        .groupBy(GROUP)
        .agg(
            F.count("*").alias("group_rows"),
            F.min("first_scrape_date").alias("group_first_date"),
            F.every(F.col("first_scrape_date").isNotNull()).alias("all_scraped"),
            F.every(~F.col("advert_live")).alias("none_live"),
        )
    )


def member_histories(status: DataFrame) -> DataFrame:
    """Return one row per (code, group), with its membership row count and the group's history."""
    member_counts = status.groupBy(F.col(MEMBER).alias(CODE), GROUP).agg(
        F.count("*").alias("own_rows")
    )
    return join_null_safe(member_counts, group_histories(status), [GROUP])


def whole_group_events(events: DataFrame, histories: DataFrame) -> DataFrame:
    """Keep ungrouped events, and those on the first date of a group with all members scraped."""
    is_group_start = F.col("all_scraped") & (F.col(DATE) == F.col("group_first_date"))
    return events.join(histories, CODE, "left").filter(
        F.col(GROUP).isNull() | is_group_start
    )


def filter_whole_group_events(
    first_observations: DataFrame, histories: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the first observations of new homes, excluding the first scrape's opening stock."""
    events = first_observations.filter(F.col(DATE) != calendar.first)
    return whole_group_events(events, histories).select(
        *events.columns,
        GROUP,
        default_if_null("group_rows", 0).alias("duplicate_adverts_added_count"),
    )


def get_additions(
    last_observations: DataFrame, histories: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return last observations that count as removals, each to be reported ``copies`` times."""
    events = last_observations.filter(F.col(DATE) != calendar.last)
    repeat_count = default_if_null("own_rows", 1) * default_if_null("group_rows", 1)
    return (
        whole_group_events(events, histories)
        .filter(F.col(GROUP).isNull() | F.col("none_live"))
        .select(*events.columns, GROUP, repeat_count.alias("copies"))
    )


def get_removals(added: DataFrame, removed: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the rows of ``added`` and ``removed`` for each scrape date."""
    counts = [
        count_by_date(added, "properties_added"),
        count_by_date(removed, "properties_removed"),
    ]
    return fill_date_spine(calendar.frame(added.sparkSession), counts)


def flow_from_lifespans(
    spans: DataFrame, memberships: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count daily additions and removals from advert lifespans, without building the reports."""
    histories = materialize(member_histories(with_status(memberships, spans, calendar)))
    added = filter_whole_group_events(
        spans.select(CODE, F.col("first_date").alias(DATE)), histories, calendar
    )
    removed = get_additions(
        spans.select(CODE, F.col("last_date").alias(DATE)), histories, calendar
    )
    counts = [
        count_by_date(added, "properties_added"),
        removed.groupBy(DATE).agg(F.sum("copies").alias("properties_removed")),
    ]
    return fill_date_spine(calendar.frame(spans.sparkSession), counts)
