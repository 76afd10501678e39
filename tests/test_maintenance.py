import pytest
from pyspark.sql import functions as F

from homeledger.columns import CODE, DATE, LOAD_ID, PAIR, ROW_ID, UPLOAD_ID
from homeledger.maintenance.snapshots import (
    SchemaChanges,
    append_scrape,
    column_completeness,
    merge_loads,
    merge_sightings,
    update_snapshots,
)
from homeledger.maintenance.verdicts import MembershipRegister, ReviewLoop, read_uploads
from homeledger.plans.market import Market
from homeledger.plans.models import SNAPSHOTS
from homeledger.plans.staging import MEMBERSHIP_FEEDS
from homeledger.quality.adverts import validate_adverts
from homeledger.sources.landed import Sources
from homeledger.sources.stored import StoredTable
from tests.compare import table, collect_tuples
from tests.markets import SourceTableBuilder, day, build_four_day_market


@pytest.fixture
def facts(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "facts"), partition_by=DATE)


def sightings(spark, load_id, *rows):
    schema = f"{DATE} date, {CODE} string, {ROW_ID} string, {LOAD_ID} string"
    return table(
        spark, [(day(n), code, row_id, load_id) for n, code, row_id in rows], schema
    )


def test_incremental_update_matches_full_rebuild(spark, tmp_path):
    def create_market(builder, name):
        return Market(
            Sources.in_folder(spark, builder.write(tmp_path / name)), f"{tmp_path}/out"
        )

    SNAPSHOTS.publish(create_market(build_four_day_market(), "before"))
    updated_market = create_market(
        build_four_day_market().advert(101, [4, 5], hour=20, price=5), "after"
    )
    rebuilt = update_snapshots(spark, updated_market).filter("rebuilt")
    assert collect_tuples(rebuilt, DATE, "adverts") == [(day(4), 15), (day(5), 1)]
    assert collect_tuples(SNAPSHOTS.table(updated_market).read()) == collect_tuples(
        SNAPSHOTS.build(updated_market)
    )


def test_upsert_replaces_existing_row_only_for_newer_load(spark, facts):
    merge_loads(
        facts, sightings(spark, "5", (1, "a", "m"), (2, "a", "n"), (2, None, "o"))
    )
    first_day_files = {
        path for path in facts.read().inputFiles() if str(day(1)) in path
    }
    merge_loads(facts, sightings(spark, "4", (2, "a", "early"), (2, "b", "late")))
    merge_loads(facts, sightings(spark, "6", (2, None, "z"), (2, None, "y")))
    merge_loads(facts, sightings(spark, "5", (2, "a", "a")))
    assert collect_tuples(facts.read(), ROW_ID) == [("late",), ("m",), ("n",), ("y",)]
    assert first_day_files < set(facts.read().inputFiles())


def test_replayed_load_writes_no_new_version(spark, facts):
    for _ in range(2):
        merge_loads(facts, sightings(spark, "5", (1, "a", "m")))
    assert facts.version().number == 1


def test_merge_handles_out_of_order_batches_of_same_load(spark, facts):
    for row_id in "mcx":
        merge_sightings(facts, sightings(spark, "5", (1, "a", row_id)))
    assert collect_tuples(facts.read(), ROW_ID) == [("c",)]


def test_table_schema_evolves_to_match_latest_scrape(spark, facts):
    def make_scrape(day_number, **values):
        return table(spark, [(day(day_number),)], f"{DATE} date").withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )

    append_scrape(facts, make_scrape(1, price=1, old="gone"))
    assert append_scrape(facts, make_scrape(2, price=2, new="")) == SchemaChanges(
        ["new"], ["old"]
    )
    assert append_scrape(facts, make_scrape(2, price=2, new="")) == SchemaChanges(
        [], []
    )
    assert collect_tuples(column_completeness(facts.read())) == [
        (DATE, 2, 2),
        ("new", 2, 1),
        ("price", 2, 2),
    ]

    append_scrape(facts, make_scrape(3, price=3, old=True))
    assert collect_tuples(facts.read()) == [
        (day(1), 1, None),
        (day(2), 2, None),
        (day(3), 3, True),
    ]
    with pytest.raises(TypeError, match="price"):
        append_scrape(facts, make_scrape(4, price="four"))


def test_membership_merge_is_idempotent_and_quarantines_null_keys(spark, tmp_path):
    builder = (
        SourceTableBuilder().group(1, 10, None).group(None, 10).group(1, 10, upload="2")
    )
    builder.group(1, 10, 11, feed="additional_duplicates", upload="3")
    market = Market.open(spark, builder.write(tmp_path))
    memberships = MembershipRegister(market)
    uploads = read_uploads(market.sources.read, MEMBERSHIP_FEEDS)
    for upload_id in "3121":
        memberships.merge(uploads.filter(F.col(UPLOAD_ID) == upload_id))
    assert collect_tuples(memberships.register.read()) == [
        ("10", "1", 3, "1", "3", True),
        ("11", "1", 1, "3", "3", False),
    ]
    assert memberships.quarantine.read().count() == 2


def test_new_verdict_can_add_previously_pruned_pair_to_review_queue(spark, tmp_path):
    market = Market.open(
        spark, build_four_day_market().different(203, 201, upload="2").write(tmp_path)
    )
    review_loop = ReviewLoop(market, "review")
    uploads = read_uploads(market.sources.read)
    queue = review_loop.start_from(uploads.filter(F.col(UPLOAD_ID) == "1"))
    assert collect_tuples(queue, *PAIR) == [("201", "203"), ("601", "602")]
    assert collect_tuples(review_loop.take_in(uploads), *PAIR) == [
        ("202", "203"),
        ("601", "602"),
    ]
    assert review_loop.verdicts.read().count() == uploads.count()


def test_validation_stores_every_distinct_row_exactly_once(spark, awkward):
    market = Market.open(spark, awkward)
    validate_adverts(spark, market)
    clean = market.table("quality", "clean_adverts").read()
    quarantined = (
        market.table("quality", "quarantined_adverts").read().drop("broken_rules")
    )
    assert collect_tuples(clean.union(quarantined)) == collect_tuples(
        market.staged("adverts").distinct()
    )
