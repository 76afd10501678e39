"""Check jobs against hand-computed results to catch bugs shared by a job and its reference SQL."""

import pytest
from pytest import approx

from homeledger.catalog import jobs
from homeledger.columns import DATE, FIRST
from tests.compare import collect_tuples
from tests.markets import SourceTableBuilder, day, build_four_day_market, make_timestamp

# A thousandth of a degree of latitude is 111.195 m.
ORIGIN = {"latitude": 0, "longitude": 0}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, builder: jobs()[job_name](spark, builder.write(tmp_path))


def build_changing_market():
    """Build scrapes for days 1, 2, 4 and 5.

    Advert 1 changes and reverts, 2 disappears and returns, and 3 first appears on day 2.
    """
    builder = (
        SourceTableBuilder()
        .advert(1, [1, 2, 5], price=10, size=50)
        .advert(1, [4], price=9)
    )
    return (
        builder.advert(2, [1, 5], price=20)
        .advert(3, [2, 4], price=30)
        .advert(None, [2])
    )


def test_change_feed(run):
    assert collect_tuples(run("advert_change_feed", build_changing_market())) == [
        (day(2), "2", "gone", None, 20, None),
        (day(2), "3", "new", None, None, 30),
        (day(4), "1", "changed", "price,size", 10, 9),
        (day(5), "1", "changed", "price,size", 9, 10),
        (day(5), "2", "returned", None, None, 20),
        (day(5), "3", "gone", None, 30, None),
    ]


def test_version_history(run):
    history_df = run("advert_version_history", build_changing_market())
    assert collect_tuples(history_df, *history_df.columns[:8]) == [
        ("1", 1, day(1), day(4), day(2), 2, 10, 50),
        ("1", 2, day(4), day(5), day(4), 1, 9, None),
        ("1", 3, day(5), None, day(5), 1, 10, 50),
        ("2", 1, day(1), None, day(5), 2, 20, None),
        ("3", 1, day(2), None, day(4), 2, 30, None),
    ]


def test_presence_spells(run):
    assert collect_tuples(run("presence_spells", build_changing_market())) == [
        ("1", 1, day(1), day(5), 4, None),
        ("2", 1, day(1), day(1), 1, None),
        ("2", 2, day(5), day(5), 1, 2),
        ("3", 1, day(2), day(4), 2, None),
    ]


def test_relisted_adverts(run):
    base_attrs = {"operation": "sale", "size": 60, "rooms": 2, **ORIGIN}
    builder = SourceTableBuilder()
    builder.advert(5, [1], price=1, **base_attrs).advert(99, [2], price=2, **base_attrs)
    builder.advert(100, [2], price=3, **base_attrs).advert(
        7, [16], **base_attrs
    ).advert(8, [31], **base_attrs)
    for code, overrides in enumerate(
        [{"agency": "a"}, {"rooms": 3}, {"latitude": 0.009}], 20
    ):
        builder.advert(code, [3], **base_attrs | overrides)
    assert collect_tuples(run("relisted_adverts", builder)) == [
        ("100", "5", day(2), 1, 1, 3),
        ("7", "100", day(16), 14, 3, None),
        ("99", "5", day(2), 1, 1, 2),
    ]


def test_match_rule_evaluation(run):
    builder = SourceTableBuilder().group(1, 1, 2).group(2, 3, 4).group(3, 7, 8, 404)
    builder.different(5, 6).different(6, 5).different(7, 8)
    adverts = [
        (100, 0),
        (100, 0.004),
        (100, 0),
        (95, 0),
        (100, 0),
        (98, 0.01),
        (100, 0),
        (100, 0),
    ]
    for code, (price, latitude) in enumerate(adverts, 1):
        builder.advert(
            code, [code], agency=str(code), price=price, latitude=latitude, longitude=0
        )
    assert collect_tuples(run("match_rule_evaluation", builder)) == [
        (0.25, 0, 0, 0, 2, None, 0),
        (0.25, 2, 0, 0, 2, None, 0),
        (0.25, 5, 1, 0, 1, 1, 0.5),
        (0.5, 0, 1, 0, 1, 1, 0.5),
        (0.5, 2, 1, 0, 1, 1, 0.5),
        (0.5, 5, 2, 0, 0, 1, 1),
        (1, 0, 1, 0, 1, 1, 0.5),
        (1, 2, 1, 0, 1, 1, 0.5),
        (1, 5, 2, 0, 0, 1, 1),
        (2, 0, 1, 0, 1, 1, 0.5),
        (2, 2, 1, 1, 1, 0.5, 0.5),
        (2, 5, 2, 1, 0, approx(2 / 3), 1),
    ]


def test_home_master_record(run):
    builder = (
        SourceTableBuilder()
        .group(1, 9, 10, 11, 12, 13)
        .advert(13, [1], price=5)
        .advert(2, [2])
    )
    builder.advert(9, [2], agency="a", price=80, size=50, rooms=3, description="ééé")
    builder.advert(10, [2], agency="a", price=80, size=61, rooms=2, description="abc")
    builder.advert(11, [2], price=1, size=0).advert(
        12, [2], agency="-", price=95, description="z"
    )
    assert collect_tuples(run("home_master_record", builder)) == [
        ("a2", 1, 1, None, None, None, None, None, None),
        ("g1", 4, 2, 80, 95, "10", 55.5, 2, "abc"),
    ]


def build_three_week_market():
    """Build three weeks of scrapes with home 1 as the initial inventory.

    The other homes are listed for 1, 3, 3 and 7 days. Adverts 5 and 6 belong to the same home.
    """
    builder = (
        SourceTableBuilder()
        .advert(1, [1, 17])
        .advert(2, [2])
        .advert(3, [5, 7])
        .advert(4, [15, 17])
    )
    return builder.advert(5, [3]).advert(6, [9]).group(1, 5, 6)


def test_market_absorption(run):
    assert collect_tuples(
        run("market_absorption", build_three_week_market()).drop(
            "province", "operation"
        )
    ) == [
        (day(1), 3, 2, 2, 1),
        (day(8), 0, 1, 1, 1),
        (day(15), 1, 0, 2, None),
    ]


def test_time_on_market_curve(run):
    assert collect_tuples(
        run("time_on_market_curve", build_three_week_market()).drop("operation")
    ) == [
        (1, 4, 1, 0, approx(3 / 4)),
        (3, 3, 1, 1, approx(1 / 2)),
        (7, 1, 1, 0, 0),
    ]


def test_repeat_price_index(run):
    builder = SourceTableBuilder()
    for code, prices in enumerate(
        [(100, 200, 100), (100, 72, 1), (100, 201, None), (None, 9, 9)]
    ):
        for day_number, price in enumerate(prices, 1):
            builder.advert(code, [day_number], price=price)
    assert collect_tuples(
        run("repeat_price_index", builder).drop("province", "operation")
    ) == [
        (day(1), 0, 1, approx(100)),
        (day(2), 2, approx(1.2), approx(120)),
        (day(3), 2, approx(0.5**0.5), approx(120 * 0.5**0.5)),
    ]


def test_load_completeness(run):
    builder = SourceTableBuilder()
    builder.add("loads", load_id="done", status=0, inserted_at=make_timestamp(1))
    builder.add("loads", load_id="failed", status=1, inserted_at=make_timestamp(1))
    for load_id, alert_name, page_number, totals, advert_count in [
        ("done", "north", 1, {"total_pages": 2, "total": 2}, 2),
        ("done", "north", 2, {"total_pages": 2, "total": 3}, 1),
        ("done", "south", 1, {"total_pages": 2, "total": 1}, 1),
        ("done", None, 1, {}, 0),
        ("failed", "north", 1, {"total_pages": 1, "total": 1}, 1),
    ]:
        lineage = {
            "_dlt_load_id": load_id,
            "alert_name": alert_name,
            "actual_page": page_number,
        }
        page = builder.add("result_pages", **lineage, **totals)
        for list_idx in range(advert_count):
            builder.add(
                "adverts", _dlt_parent_id=page["_dlt_id"], _dlt_list_idx=list_idx
            )
    for rows in builder.rows.values():
        rows *= 2
    assert collect_tuples(run("load_completeness", builder)) == [
        ("done", None, None, 1, None, 0, True, False),
        ("done", "north", 2, 2, 3, 3, True, True),
        ("done", "south", 2, 1, 1, 1, True, False),
        ("failed", "north", 1, 1, 1, 1, False, False),
    ]


def test_scraped_judged_pairs_have_nullable_distance_and_price_gap(run):
    builder = (
        SourceTableBuilder().advert(1, [1], price=9).advert(1, [2], price=50, **ORIGIN)
    )
    builder.advert(2, [1], latitude=1, longitude=0).advert(3, [2], price=80)
    builder.advert(4, [2], price=20, latitude=91, longitude=0)
    for other_code in (2, 3, 4, 404):
        builder.different(other_code, 1)
    assert collect_tuples(run("judged_pair_distances", builder)) == [
        ("1", "2", approx(111.195, abs=1e-3)),
        ("1", "3", None),
        ("1", "4", None),
    ]
    price_gaps = collect_tuples(run("judged_pair_price_gaps", builder))
    assert price_gaps == [("1", "2", None), ("1", "3", -30), ("1", "4", 30)]


def test_snapshot_counts_are_sorted_by_date_descending(run):
    counts = run("snapshots_per_date", build_four_day_market()).collect()
    assert [row[DATE] for row in counts] == [day(4), day(3), day(2), day(1)]


def test_matches_are_sorted_by_first_advert_layout(run):
    builder = SourceTableBuilder()
    for code, (size, rooms) in enumerate(
        [(90, 1), (40, 3), (None, 9), (40, 2), (40, 2)], 1
    ):
        builder.advert(
            code, [1], agency="a", price=code, size=size, rooms=rooms, **ORIGIN
        )
        builder.advert(90 + code, [1], agency="b", price=code, **ORIGIN)
    assert [row[FIRST] for row in run("matches_by_layout", builder).collect()] == list(
        "34521"
    )
