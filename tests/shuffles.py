"""Helpers for inspecting which columns a job shuffles."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest

# The latest stock holds a single date, whose rows pass through two joins.
LATEST_STOCK_SHUFFLES = 2


@contextmanager
def recorded_writes(spark):
    """Capture the DataFrames written inside the block, with automatic broadcast joins disabled."""
    dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(threshold_key)

    def record_write(df):
        dfs.append(df)
        return get_writer(df)

    spark.conf.set(threshold_key, "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "write", property(record_write))
            yield dfs
    finally:
        spark.conf.set(threshold_key, original_threshold)


def collect_shuffle_columns(spark, job):
    """Return the input columns of each shuffle in the DataFrames that ``job`` writes or returns."""
    with recorded_writes(spark) as dfs:
        dfs.append(job())
        with redirect_stdout(StringIO()) as plans:
            for df in dfs:
                df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plans.getvalue()
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def count_text_shuffles(spark, job):
    """Count the shuffles in ``job`` that include the ``description`` or ``url`` column."""
    shuffles = collect_shuffle_columns(spark, job)
    assert shuffles
    return sum(bool(columns & {"description", "url"}) for columns in shuffles)
