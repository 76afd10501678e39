"""Test the warehouse tables against hand-calculated results for a four-day market."""

from collections import Counter

import pytest

from homeledger.columns import CODE, DATE, GROUP, PAIR
from homeledger.homes.current import unique_homes_latest_corrected
from homeledger.homes.lifespans import home_entries_and_exits
from homeledger.plans import tables
from homeledger.plans.memberships import MEMBER
from homeledger.plans.review_queue import PAIR_GROUP_COLUMNS
from tests.compare import collect_tuples
from tests.markets import SourceTableBuilder, day, build_four_day_market

LAST_DAY_ONLY_CODES = ["203", "601", "602", "603", "701", "702", "801", "802"]
LISTING_COUNT_COLUMNS = (CODE, GROUP, "live_listings", "all_time_listings")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return build_four_day_market().write(tmp_path_factory.mktemp("four_days"))


def test_snapshots_keep_latest_load_per_day_and_drop_undated_rows(spark, folder):
    snapshots = collect_tuples(
        tables.daily_snapshots(spark, folder), DATE, CODE, "price"
    )
    assert Counter(row[0] for row in snapshots) == {
        day(1): 7,
        day(2): 10,
        day(3): 8,
        day(4): 15,
    }
    assert (day(2), "101", 99_000) in snapshots
    assert "104" not in {row[1] for row in snapshots}


def test_membership_status(spark, folder):
    status = {
        row[MEMBER]: row for row in tables.membership_status(spark, folder).collect()
    }
    live_codes = {code for code, row in status.items() if row.advert_live}
    assert live_codes == {"201", "202", "301", "99", "100"}
    assert (
        status["201"].ID
        == "d3688156c666687a36095e41c4d5a121edc06fb24d1d270857f23f290a86a869"
    )
    assert (status["402"].first_scrape_date, status["402"].latest_scrape_date) == (
        day(2),
        day(3),
    )


def test_review_queue_has_one_unreviewed_pair_per_group(spark, folder):
    queue = collect_tuples(
        tables.duplicate_review_queue(spark, folder), *PAIR, *PAIR_GROUP_COLUMNS
    )
    assert queue == [("201", "203", "1", None), ("601", "602", None, None)]


def test_daily_deduplication_keeps_lexicographically_smallest_code_per_group(
    spark, folder
):
    expected = {
        1: ["101", "103", "201", "301", "501"],
        2: ["101", "102", "201", "301", "401", "501"],
        3: ["101", "102", "201", "301", "402", "502", "99"],
        4: ["101", "103", "201", "301", "100", *LAST_DAY_ONLY_CODES],
    }
    homes = collect_tuples(tables.unique_homes_daily(spark, folder), DATE, CODE)
    assert homes == sorted(
        (day(n), code) for n, codes in expected.items() for code in codes
    )


def test_group_with_delisted_max_code_appears_only_in_corrected_stock(spark, folder):
    ungrouped = [(code, "-", 1, 1) for code in ["101", "103", *LAST_DAY_ONLY_CODES]]
    expected_latest = sorted([("202", "1", 2, 2), ("99", "5", 2, 2), *ungrouped])
    assert (
        collect_tuples(
            tables.unique_homes_latest(spark, folder), *LISTING_COUNT_COLUMNS
        )
        == expected_latest
    )
    corrected = collect_tuples(
        unique_homes_latest_corrected(spark, folder), *LISTING_COUNT_COLUMNS
    )
    assert corrected == sorted([*expected_latest, ("301", "2", 1, 2)])


def test_duplicate_advert_for_existing_home_is_not_counted_as_added(spark, folder):
    added = collect_tuples(
        tables.homes_added(spark, folder), DATE, CODE, "duplicate_adverts_added_count"
    )
    earlier_additions = [
        (day(2), "102", 0),
        (day(2), "401", 2),
        (day(2), "402", 2),
        (day(3), "99", 2),
    ]
    assert added == earlier_additions + [
        (day(4), code, 0) for code in LAST_DAY_ONLY_CODES
    ]


def test_group_removals_are_duplicated_or_missing_except_in_corrected_events(
    spark, folder
):
    removed = collect_tuples(tables.homes_removed(spark, folder), DATE, CODE)
    assert removed == [(day(2), "401"), (day(2), "401"), (day(3), "102")]
    exits_df = home_entries_and_exits(spark, folder).filter("event = 'removed'")
    assert collect_tuples(exits_df, DATE, CODE) == [
        (day(3), "102"),
        (day(3), "402"),
        (day(3), "502"),
    ]


def test_market_flow_is_zero_filled_and_sorted_by_date_descending(spark, folder):
    flow = [tuple(row)[:3] for row in tables.daily_market_flow(spark, folder).collect()]
    assert flow == [(day(4), 8, 0), (day(3), 1, 1), (day(2), 3, 2), (day(1), 0, 0)]


def test_membership_in_both_feeds_is_counted_twice(spark, tmp_path):
    folder = (
        build_four_day_market()
        .group(1, 201, feed="additional_duplicates")
        .write(tmp_path)
    )
    assert ("202", "1", 3, 3) in collect_tuples(
        tables.unique_homes_latest(spark, folder), *LISTING_COUNT_COLUMNS
    )


def test_homes_added_excludes_group_with_unscraped_member(spark, tmp_path):
    folder = build_four_day_market().group(5, 1000).write(tmp_path)
    assert ("99",) not in collect_tuples(tables.homes_added(spark, folder), CODE)


def test_group_of_null_codes_disables_deduplication(spark, tmp_path):
    folder = build_four_day_market().group(6, None).write(tmp_path)
    assert tables.unique_homes_latest(spark, folder).count() == 15


def test_code_representing_two_groups_appears_twice_per_day(spark, tmp_path):
    folder = build_four_day_market().group(7, 201).write(tmp_path)
    assert (
        tables.unique_homes_daily(spark, folder).filter(f"{CODE} = '201'").count() == 8
    )


def test_dates_and_timestamps_ignore_session_time_zone(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    loads_df = tables.stage_loads(
        spark, SourceTableBuilder().advert(1, [1], hour=23).write(tmp_path)
    )
    formatted_df = loads_df.selectExpr(DATE, "string(dbt_loaded_at_utc)")
    assert collect_tuples(formatted_df) == [(day(1), "2024-02-01 00:00:00")]
