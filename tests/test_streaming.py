"""Streaming jobs must match batch results regardless of arrival order, batch boundaries and restarts."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from homeledger.catalog import jobs
from homeledger.plans.market import Market
from homeledger.plans.staging import VERDICT_FEEDS
from homeledger.sources.landed import Sources
from homeledger.streaming.adverts import (
    stream_daily_snapshots,
    stream_market_flow,
    stream_price_drop_alerts,
)
from homeledger.streaming.pages import stream_page_arrivals
from homeledger.streaming.triggers import triggered_refresh
from homeledger.streaming.verdicts import stream_review_queue
from tests.compare import query_definition, collect_tuples
from tests.markets import (
    SourceTableBuilder,
    generate_edge_case_market,
    day,
    build_four_day_market,
    make_timestamp,
    write_rows,
)

STREAMING_JOB_FEEDS = {
    "stream_review_queue": VERDICT_FEEDS,
    "stream_daily_snapshots": ["adverts"],
    "stream_market_flow": ["adverts"],
    "stream_agency_activity": ["adverts"],
    "stream_advert_state": ["adverts"],
    "stream_price_drop_alerts": ["adverts"],
    "stream_page_arrivals": ["adverts", "result_pages"],
}
DATE_BASED_JOBS = [
    "stream_daily_snapshots",
    "stream_market_flow",
    "stream_agency_activity",
    "stream_advert_state",
]


class IncrementalSources:
    """Test sources in which selected feeds arrive one file at a time."""

    def __init__(self, spark, builder, streaming_feeds, root):
        self.spark, self.root, self.files = spark, root, 0
        self.folder = builder.write(root / "complete")
        self.locations = Sources.in_folder(spark, self.folder).locations
        for name in streaming_feeds:
            (root / name).mkdir()
            self.locations[name] = str(root / name)

    def land(self, name, rows):
        self.files += 1
        temp_file = self.root / f"{self.files}.parquet"
        write_rows(name, rows, temp_file)
        temp_file.rename(self.root / name / temp_file.name)

    def market(self):
        """Return a new Market with only persisted state, simulating a restart."""
        return Market(
            Sources(self.spark, self.locations, files_per_batch=1),
            f"{self.root}/output",
        )

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
        (commits_dir,) = Path(self.root, "output/streaming/_progress").glob("*/commits")
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda path: int(path.name.split(".")[0])
        )
        for path in commits_dir.glob(f"*{last_commit.name.split('.')[0]}*"):
            path.unlink()


def run_in_pieces(spark, name, root):
    builder = generate_edge_case_market(seed=2)
    sources = IncrementalSources(spark, builder, STREAMING_JOB_FEEDS[name], root)
    assert jobs()[name](spark, sources.market()).count() == 0
    for feed in STREAMING_JOB_FEEDS[name]:
        sources.land(feed, builder.rows[feed][0::3])
    jobs()[name](spark, sources.market())
    sources.forget_last_batch()
    for feed in STREAMING_JOB_FEEDS[name]:
        sources.land(feed, builder.rows[feed][1::3])
        sources.land(feed, builder.rows[feed][2::3] + builder.rows[feed][:20])
    return jobs()[name](spark, sources.market()).toArrow(), query_definition(
        sources.folder, name
    )


@pytest.fixture(scope="class")
def piecewise(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_in_pieces, spark, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOB_FEEDS
        }


def run_with_late_lineage(spark, name, root):
    """Run a job as adverts, then pages, then loads arrive; one load is recorded again after midnight."""
    builder = generate_edge_case_market(seed=2, adverts=40)
    sources = IncrementalSources(
        spark, builder, ["adverts", "result_pages", "loads"], root
    )
    early_loads = [
        load
        for load in builder.rows["loads"]
        if load["inserted_at"] != make_timestamp(10, 0.1)
    ]
    sources.land("adverts", builder.rows["adverts"])
    assert jobs()[name](spark, sources.market()).count() == 0
    sources.land("result_pages", builder.rows["result_pages"])
    sources.land(
        "loads",
        [load for load in early_loads if load["inserted_at"] != make_timestamp(2)],
    )
    jobs()[name](spark, sources.market())
    sources.land("loads", builder.rows["loads"])
    return jobs()[name](spark, sources.market()).toArrow(), query_definition(
        sources.folder, name
    )


def test_load_record_written_in_place_releases_quarantined_rows(spark, tmp_path):
    builder = SourceTableBuilder().advert(1, [1, 2])
    late_load = builder.rows["loads"].pop()
    market = Market.open(spark, builder.write(tmp_path))
    assert stream_daily_snapshots(spark, market).count() == 1
    write_rows("loads", [*builder.rows["loads"], late_load], tmp_path / "loads.parquet")
    assert stream_daily_snapshots(spark, market).count() == 2


def test_removal_is_retracted_when_advert_reappears(spark, tmp_path):
    builder = SourceTableBuilder().advert(1, [1, 2, 3]).advert(2, [1, 3])
    *earlier_rows, reappeared_row = builder.rows["adverts"]
    sources = IncrementalSources(spark, builder, ["adverts"], tmp_path)
    sources.land("adverts", earlier_rows)
    assert collect_tuples(stream_market_flow(spark, sources.market()))[0] == (
        day(1),
        0,
        1,
    )
    sources.land("adverts", [reappeared_row])
    assert collect_tuples(stream_market_flow(spark, sources.market()))[0] == (
        day(1),
        0,
        0,
    )


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    builder = SourceTableBuilder().advert(
        1, [1, 2], drop_date=make_timestamp(1), price_drop_value=500
    )
    builder.advert(1, [3], drop_date=make_timestamp(3), price_drop_value=900)
    sources = IncrementalSources(spark, builder, ["adverts"], tmp_path)
    alerts_table = sources.market().table("streaming", "price_drop_alerts")
    alert_counts = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_price_drop_alerts, spark, sources.market(), every="1 second"
        )
        try:
            for expected_version, row in enumerate(builder.rows["adverts"], 1):
                sources.land("adverts", [row])
                deadline = time.monotonic() + 120
                while alerts_table.version().number < expected_version:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
                alert_counts.append(alerts_table.read().count())
        finally:
            for query in spark.streams.active:
                query.stop()
    assert alert_counts == [1, 1, 2]


def test_undated_row_is_quarantined_once(spark, tmp_path):
    builder = build_four_day_market()
    sources = IncrementalSources(spark, builder, ["adverts"], tmp_path)
    for _ in range(2):
        sources.land("adverts", builder.rows["adverts"])
    market = sources.market()
    assert stream_daily_snapshots(spark, market).count() == 40
    quarantine_df = market.table("streaming", "daily_snapshots_undated").read()
    assert collect_tuples(quarantine_df, "property_code") == [("104",)]


def test_market_is_reusable_after_stream_cleanup(spark, tmp_path):
    market = Market.open(spark, build_four_day_market().write(tmp_path))
    assert stream_review_queue(spark, market).count() == 2
    assert market.live("price").count() == 15


def test_failed_refresh_records_notification_and_retries_after_restart(
    spark, tmp_path, caplog
):
    def make_message(message_id, data):
        """Return a one-row batch containing a synthetic trigger message."""
        return [
            {"message_id": message_id, "publish_time": make_timestamp(5), "data": data}
        ]

    def read_operations_table(name, *columns):
        return collect_tuples(
            sources.market().table("operations", name).read(), *columns
        )

    caplog.set_level(logging.INFO, "homeledger")
    builder = build_four_day_market()
    sources = IncrementalSources(
        spark, builder, ["refresh_messages", "adverts"], tmp_path
    )
    sources.land("refresh_messages", make_message("bad", "not Base64"))
    triggered_refresh(spark, sources.market())
    sources.land("refresh_messages", make_message("good", "Z28gbm93"))
    with pytest.raises(StreamingQueryException):
        triggered_refresh(spark, sources.market())
    assert read_operations_table("refresh_notices", "status") == [("failure",)]
    assert read_operations_table("refresh_messages", "message_id") == [("bad",)]

    sources.land("adverts", builder.rows["adverts"])
    sources.land("refresh_messages", make_message("good", "Z28gbm93"))
    assert collect_tuples(
        triggered_refresh(spark, sources.market()).drop("publish_time")
    ) == [
        ("bad", None, "rejected", None, None),
        ("good", "go now", "refreshed", 40, 2),
    ]
    assert read_operations_table("refresh_notices", "status") == [
        ("failure",),
        ("success",),
    ]
    assert "go now" in caplog.text


def test_late_rows_are_stored_in_period_where_page_first_appeared(spark, tmp_path):
    builder = SourceTableBuilder().advert(1, [1]).advert(2, [2]).advert(3, [1])
    sources = IncrementalSources(
        spark, builder, STREAMING_JOB_FEEDS["stream_page_arrivals"], tmp_path
    )
    first_row, second_row, late_row = builder.rows["adverts"]
    for rows in ([first_row], [second_row], [late_row, first_row]):
        sources.land("adverts", rows)
        page_states_df = stream_page_arrivals(
            spark, sources.market(), batches_per_period=1
        )
    old_page_id = builder.page(1)
    new_page_id = builder.page(2)
    assert dict(collect_tuples(page_states_df, "page_id", "received")) == {
        old_page_id: 2,
        new_page_id: 1,
    }
    arrivals_df = sources.market().table("streaming", "page_arrivals").read()
    assert collect_tuples(arrivals_df, "period", "page_id") == [
        (0, old_page_id),
        (0, old_page_id),
        (1, new_page_id),
    ]
