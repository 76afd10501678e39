"""Advert version history, change feed and price changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.functions.adverts import asking_price, price_difference
from homeledger.functions.text import digest
from homeledger.operators.series import (
    advert_history_window,
    differs_from_previous,
    previous_value,
)
from homeledger.operators.wide import ROW_ADDRESS_COLUMNS, WideRows
from homeledger.plans.market import Market, Source

VERSIONED_COLUMNS = (
    "price",
    "size",
    "rooms",
    "bathrooms",
    "status",
    "num_photos",
    "description",
)
TRACKED_COLUMNS = ("price", "size", "status", "num_photos", "description")

# The widest bitmask that can be incremented without overflowing a signed long.
_SCRAPES_PER_PERIOD = 62


def versions(
    snapshots: DataFrame,
    tracked_cols: tuple[str, ...] = VERSIONED_COLUMNS,
    passthrough_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Collapse an advert's consecutive snapshots with equal ``tracked_cols`` into one version row.

    Values for ``passthrough_cols`` come from the first snapshot of each version.
    """
    history_window = advert_history_window()
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = snapshots.withColumns(
        {
            "place": F.row_number().over(history_window),
            "changed": F.greatest(
                *map(differs_from_previous, tracked_cols), previous_value(DATE).isNull()
            ),
            "date_before": previous_value(DATE),
            "final_date": F.max(DATE).over(unbounded_window),
            "final_place": F.count("*").over(unbounded_window),
        }
    ).filter("changed")
    next_start_row = F.coalesce(
        F.lead("place").over(history_window), F.col("final_place") + 1
    )
    return version_starts.select(
        CODE,
        F.row_number().over(history_window).cast("long").alias("version"),
        F.col(DATE).alias("valid_from"),
        F.lead(DATE).over(history_window).alias("valid_to"),
        F.coalesce(F.lead("date_before").over(history_window), "final_date").alias(
            "last_seen"
        ),
        (next_start_row - F.col("place")).alias("dates_seen"),
        *tracked_cols,
        *passthrough_cols,
    )


def advert_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Store an SCD Type 2 history with one row per advert version and its validity dates.

    Snapshots are compared by hash, and the full values are fetched once per version.
    """
    market = Market.open(spark, source)
    snapshots = market.wide_snapshots(VERSIONED_COLUMNS, _content().alias("content"))
    version_keys = versions(
        snapshots.keys.dropna(subset=CODE), ("content",), ROW_ADDRESS_COLUMNS
    ).drop("content")
    history = snapshots.whole(version_keys).select(
        *version_keys.drop(*ROW_ADDRESS_COLUMNS).columns, *VERSIONED_COLUMNS
    )
    return market.table("history", "advert_versions").replace(history).read()


def _content() -> Column:
    """Hash the versioned columns. Adding zero normalizes -0.0 to 0.0 so both hash the same."""
    normalized = {name: F.col(name) + 0.0 for name in ("price", "size")}
    normalized["description"] = digest("description")
    return digest(
        F.to_json(
            F.struct(*(normalized.get(n, F.col(n)).alias(n) for n in VERSIONED_COLUMNS))
        )
    )


def advert_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """List the adverts that are new, returned, changed or gone between consecutive scrapes."""
    market = Market.open(spark, source)
    compare_cols = [
        digest(name).alias(name) if name == "description" else name
        for name in TRACKED_COLUMNS
    ]
    snapshots = market.calendar.number(
        market.snapshots(*compare_cols).dropna(subset=CODE)
    )
    scrape_no = F.col("scrape_no")
    last_no = F.col("last_no")
    dates = market.calendar.array
    intervals = _find_unchanged_intervals(snapshots).withColumns(
        {DATE: F.get(dates, scrape_no), "next_scrape_date": F.get(dates, last_no + 1)}
    )
    transitions = intervals.select(
        "*",
        (scrape_no - previous_value("last_no")).alias("step_in"),
        (F.lead("scrape_no").over(advert_history_window()) - last_no).alias("step_out"),
        previous_value("price").alias("old_price"),
        F.concat_ws(
            ",", *(F.when(differs_from_previous(c), c) for c in TRACKED_COLUMNS)
        ).alias("edits"),
    )
    price = F.col("price")
    scrapes_since_previous = F.col("step_in")
    start_event = (
        F.when(
            scrapes_since_previous.isNull() & (scrape_no > 0),
            _build_change_event(DATE, "new", new=price),
        )
        .when(
            scrapes_since_previous > 1, _build_change_event(DATE, "returned", new=price)
        )
        .when(
            (scrapes_since_previous == 1) & (F.col("edits") != ""),
            _build_change_event(
                DATE, "changed", F.col("edits"), F.col("old_price"), price
            ),
        )
    )
    is_absent_next_scrape = F.col("next_scrape_date").isNotNull() & ~F.col(
        "step_out"
    ).eqNullSafe(1)
    end_event = F.when(
        is_absent_next_scrape,
        _build_change_event("next_scrape_date", "gone", old=price),
    )
    return (
        transitions.select(CODE, F.inline(F.array(start_event, end_event)))
        .dropna(subset="change")
        .select(DATE, CODE, "change", "changed_columns", "old_price", "new_price")
    )


def _find_unchanged_intervals(snapshots: DataFrame) -> DataFrame:
    """Find the intervals, ``scrape_no`` to ``last_no``, where an advert was present and unchanged.

    Adverts rarely change, so each period's scrapes are aggregated into a single bitmask row before
    any shuffle. An interval that crosses a period boundary is split into multiple rows.
    """
    period = F.expr(f"scrape_no - scrape_no % {_SCRAPES_PER_PERIOD} AS period")
    presence_mask = F.expr(
        f"bit_or(shiftleft(1L, scrape_no % {_SCRAPES_PER_PERIOD})) AS seen"
    )
    run_length = F.expr(
        "bit_count(shiftright(seen, bit) ^ (shiftright(seen, bit) + 1)) - 1"
    )
    start_no = F.col("period") + F.col("bit")
    return (
        snapshots.groupBy(CODE, *TRACKED_COLUMNS, period)
        .agg(presence_mask)
        .withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_SCRAPES_PER_PERIOD - 1)))
        )
        .filter("getbit(seen & ~shiftleft(seen, 1), bit) = 1")
        .select(
            CODE,
            *TRACKED_COLUMNS,
            start_no.alias("scrape_no"),
            (start_no + run_length - 1).alias("last_no"),
        )
    )


def _build_change_event(
    date_col: str,
    change_type: str,
    changed_columns: Column | None = None,
    old: Column | None = None,
    new: Column | None = None,
) -> Column:
    return F.struct(
        F.col(date_col).alias(DATE),
        F.lit(change_type).alias("change"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
        F.lit(old).cast("double").alias("old_price"),
        F.lit(new).cast("double").alias("new_price"),
    )


def price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List every asking price change, and whether the portal advertised it as a reduction."""
    snapshots = Market.open(spark, source).snapshots("price", "price_drop_value")
    changes = (
        snapshots.filter(F.col(CODE).isNotNull() & asking_price().isNotNull())
        .withColumns(
            {
                "previous_date": previous_value(DATE),
                "old_price": previous_value("price"),
            }
        )
        .withColumnRenamed("price", "new_price")
        .filter(F.col("new_price") != F.col("old_price"))
    )
    price_delta = price_difference("new_price", "old_price")
    return changes.select(
        CODE,
        DATE,
        "previous_date",
        "old_price",
        "new_price",
        (100 * price_delta / F.col("old_price")).alias("change_percent"),
        F.row_number().over(advert_history_window()).cast("long").alias("change_no"),
        F.col("price_drop_value").eqNullSafe(-price_delta).alias("advertised"),
    )
