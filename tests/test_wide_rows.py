from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from homeledger.catalog import jobs
from homeledger.operators.wide import WideRows
from tests.compare import assert_same_rows, query_definition, get_query_plan, table


@pytest.fixture(params=["broadcast", "marked blocks", "whole blocks"])
def way(request, monkeypatch):
    """Select each row fetch strategy, from broadcast for small inputs to whole blocks for any size."""
    if request.param != "broadcast":
        monkeypatch.setattr("homeledger.operators.wide._MOST_BROADCAST_ROWS", 0)
        monkeypatch.setattr("homeledger.operators.wide._BLOCK_ROWS", 200)
    if request.param == "whole blocks":
        monkeypatch.setattr("homeledger.operators.wide._MOST_BROADCAST_BITMAPS", 0)
    return request.param


def test_fetched_rows_match_inner_join(spark, configure, way):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    texts = [None, "", "é\n😀"]
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6, UTC)
    rows = [(n % 11 or None, texts[n % 3], n / 7, timestamp, [n]) for n in range(500)]
    schema = "key long, text string, share double, seen timestamp, list array<long>"
    df = table(spark, rows * 2, schema).repartition(2)
    lookup_df = table(
        spark, [(1, "a"), (1, "b"), (2, None), (7, "c")], "key long, added string"
    )
    fetched_df = (
        WideRows.of(df, "key")
        .transform(lambda keys_df: keys_df.join(lookup_df, "key"))
        .whole()
    )
    assert ("MapInArrow" in get_query_plan(fetched_df)) == (way != "broadcast")
    assert_same_rows(fetched_df, df.join(lookup_df, "key"))


@pytest.mark.parametrize("way", ["marked blocks"], indirect=True)
@pytest.mark.parametrize(
    "name", ["daily_snapshots", "stream_daily_snapshots", "validate_adverts"]
)
def test_job_using_block_fetch_matches_reference_query(name, spark, awkward, way):
    assert_same_rows(jobs()[name](spark, awkward), query_definition(awkward, name))
