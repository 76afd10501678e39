"""Time series operators for dated snapshots, where each row records presence on that date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE
from homeledger.operators.ranking import keep_one_per_key


def date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


def observed_dates(df: DataFrame) -> DataFrame:
    return df.select(DATE).distinct()


@dataclass(frozen=True)
class Calendar:
    """The distinct scrape dates, in ascending order.

    There is at most one per day regardless of data volume, so they are collected once and used as
    literals in later query plans, which enables partition pruning.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        return cls(tuple(sorted(row[DATE] for row in observed_dates(df).collect())))

    @property
    def first(self) -> Column:
        """The earliest scrape date, or null if the calendar is empty."""
        return date_literal(min(self.dates, default=None))

    @property
    def last(self) -> Column:
        """The latest scrape date, or null if the calendar is empty."""
        return date_literal(max(self.dates, default=None))

    @property
    def array(self) -> Column:
        return F.expr(f"array({self._literals})").cast("array<date>")

    def covers(self, column: str = DATE) -> Column:
        """Return a predicate that is true when ``column`` is one of the calendar's dates."""
        return F.expr(f"{column} IN ({self._literals})") if self.dates else F.lit(False)

    def spread(self, before: int = 0, after: int = 0) -> "Calendar":
        """Return a calendar extended by the given number of days before and after each date."""
        offsets = [timedelta(days) for days in range(-before, after + 1)]
        return Calendar(
            tuple(sorted({day + offset for day in self.dates for offset in offsets}))
        )

    def earlier_by(self, days: int) -> "Calendar":
        """Return the calendar as of ``days`` days before its latest date."""
        return Calendar(
            tuple(day for day in self.dates if (self.dates[-1] - day).days >= days)
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per scrape date, with its ``scrape_no`` and ``next_scrape_date``."""
        dates = self.array
        numbered = spark.range(0, 1, 1, 1).select(
            F.posexplode(dates).alias("scrape_no", DATE)
        )
        return numbered.withColumn(
            "next_scrape_date", F.get(dates, F.col("scrape_no") + 1)
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Join ``frame`` to ``df``, numbering scrapes consecutively even across missed days."""
        return df.join(F.broadcast(self.frame(df.sparkSession)), DATE)

    @property
    def _literals(self) -> str:
        return ", ".join(f"DATE '{day}'" for day in self.dates)


def advert_history_window() -> WindowSpec:
    """Return a per-advert window ordered by date. It stays small, with at most one row per day."""
    return Window.partitionBy(CODE).orderBy(DATE)


def previous_value(column: str) -> Column:
    """Return the column's value in the advert's previous snapshot."""
    return F.lag(column).over(advert_history_window())


def differs_from_previous(column: str) -> Column:
    """Check whether the value changed since the previous snapshot, using null-safe equality."""
    return ~F.col(column).eqNullSafe(previous_value(column))


def lifespans(df: DataFrame, key: str = CODE) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
    )


def get_first_and_last_snapshots(df: DataFrame) -> DataFrame:
    """Return each advert's first and last dates and snapshots (``opening`` and ``closing``)."""
    snapshot = F.struct(*(name for name in df.columns if name != DATE))
    return (
        df.filter(F.col(CODE).isNotNull())
        .groupBy(CODE)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.min_by(snapshot, DATE).alias("opening"),
            F.max_by(snapshot, DATE).alias("closing"),
        )
    )


def get_latest_snapshots(df: DataFrame) -> DataFrame:
    """Return the latest snapshot of each advert."""
    return keep_one_per_key(df.filter(F.col(CODE).isNotNull()), [CODE], [F.desc(DATE)])


def count_by_date(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy(DATE).agg(F.count("*").alias(output_col))


def fill_date_spine(dates: DataFrame, count_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left-join each DataFrame of daily counts to ``dates``, filling missing counts with 0."""
    spine = dates.select(DATE)
    for daily_counts in count_dfs:
        spine = spine.join(daily_counts, DATE, "left")
    return spine.fillna(0)
