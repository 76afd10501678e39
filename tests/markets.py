"""Small source tables for tests. All names, numbers and texts are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from homeledger.columns import AGENCY, PHONE
from homeledger.sources.schemas import AMENITIES, SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(day_number):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def make_timestamp(day_number, hour=6):
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day_number, hours=hour)


def distance_km(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


class SourceTableBuilder:
    """Builds the source tables row by row, filling in IDs and lineage columns."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self._pages = {}
        self._ids = random.Random(0)

    def add(self, table, **values):
        if "_dlt_id" in SCHEMAS[table]:
            values.setdefault("_dlt_id", f"{self._ids.getrandbits(48):012x}")
        self.rows[table].append(values)
        return values

    def page(self, day_number, hour=6):
        """Get or create the single-page load for the given day and hour, and return its page ID."""
        if (day_number, hour) not in self._pages:
            load_id = str(make_timestamp(day_number, hour).timestamp())
            self.add(
                "loads",
                load_id=load_id,
                status=0,
                inserted_at=make_timestamp(day_number, hour),
            )
            self._pages[day_number, hour] = self.add(
                "result_pages", _dlt_load_id=load_id
            )["_dlt_id"]
        return self._pages[day_number, hour]

    def advert(self, code, days, hour=6, agency=None, **values):
        for day_number in days:
            lineage = {
                "_dlt_parent_id": self.page(day_number, hour),
                "_dlt_list_idx": 0,
            }
            self.add(
                "adverts", property_code=code, **(lineage | {AGENCY: agency} | values)
            )
        return self

    def group(self, group_id, *codes, feed="reviewed_duplicates", upload="1"):
        for code in codes:
            self.add(
                feed,
                property_code=code,
                duplicate_group_id=group_id,
                _dlt_load_id=upload,
            )
        return self

    def different(self, code_a, code_b, upload="1"):
        pair = {"property_code_1": code_a, "property_code_2": code_b}
        self.add("reviewed_distinct", _dlt_load_id=upload, **pair)
        return self

    def write(self, folder):
        """Write one Parquet file per table and return the folder path."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            write_rows(name, rows, f"{folder}/{name}.parquet")
        return str(folder)


def write_rows(table, rows, path):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({name: _TYPES[dtype] for name, dtype in SCHEMAS[table].items()})
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def build_four_day_market():
    """Build a four-day dataset of 22 adverts, each covering one warehouse rule."""
    builder = SourceTableBuilder()
    for code, days, price, latitude, agency in [
        (101, [1, 2, 3, 4], 100_000, 37.0, "a"),
        (102, [2, 3], 110_000, 37.1, "a"),  # added, then removed
        (103, [1, 4], 120_000, 37.2, "a"),  # reappears after a gap
        (201, [1, 2, 3, 4], 200_000, 38.100, "a"),
        (202, [2, 3, 4], 200_000, 38.104, "b"),  # duplicate of 201
        (203, [4], 200_000, 38.108, "c"),  # matches both 201 and 202
        (301, [1, 2, 3, 4], 300_000, 38.3, "a"),
        (302, [1, 2], 300_000, 38.3, "b"),  # highest code in its group, later removed
        (401, [2], 400_000, 38.4, "a"),  # removed after its group's first day
        (402, [2, 3], 400_000, 38.4, "b"),
        (501, [1, 2], 500_000, 38.5, "a"),
        (502, [1, 2, 3], 500_000, 38.5, "b"),
        (99, [3, 4], 150_000, 38.6, "a"),  # sorts after 100 as a string
        (100, [4], 150_000, 38.6, "b"),
        (601, [4], 600_000, 39.0, "a"),
        (602, [4], 600_000, 39.0089, None),  # 0.9896 km from 601
        (603, [4], 600_000, 38.991, "b"),  # 1.0008 km from 601
        (701, [4], 700_000, 39.2, None),  # two private sellers are never matched
        (702, [4], 700_000, 39.2, None),
        (801, [4], 800_000, 39.4, "a"),  # reviewed as distinct from 802
        (802, [4], 800_000, 39.4, "b"),
    ]:
        builder.advert(
            code, days, agency=agency, price=price, latitude=latitude, longitude=-9.0
        )
    builder.advert(101, [2], hour=18, price=99_000)
    orphan_page = builder.add("result_pages", _dlt_load_id="never recorded")
    builder.advert(104, [1], _dlt_parent_id=orphan_page["_dlt_id"])
    builder.group(1, 201, 202).group(2, 301, 302).group(3, 401, 402)
    builder.group(4, 501, 502, feed="additional_duplicates")
    return builder.group(5, 99, 100, feed="additional_duplicates").different(802, 801)


# A typical location, the antimeridian, both poles, and the origin (0, 0).
_TOWN_COORDINATES = [
    (38.7, -9.1),
    (-16.8, 179.998),
    (89.996, 20.0),
    (-89.999, -100.0),
    (0.0, 0.0),
]
_PRICES = [100_000.0] * 4 + [
    95_000.0,
    98_000.0,
    94_999.0,
    250_000.0,
    750.0,
    1.0,
    0.0,
    -5.0,
    None,
]
_AGENCIES = [
    "alba",
    "alba",
    "Alba",
    "alba ",
    "brio",
    "cedro",
    "Ünal",
    "😀 homes",
    "",
    "-",
    None,
]
_WORDS = (
    "bright quiet flat house garden terrace lift view park school oak stone".split()
)
# Synthetic edge cases: blanks, quotes, escapes, Unicode and control characters.
_EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    ' "quoted", with \\ and \\" inside\r\n\tnext line ',
    "#null,\\N,'  café 🏠\x0b",
    "\x00zero\x00byte\x01",
    '"',
]
# Synthetic base64 message payloads: the first three are valid, the rest deliberately invalid.
_MESSAGES = [
    "cmVmcmVzaA==",
    "",
    "w6k=",
    None,
    "cmVmcmVzaA",
    "//5nbw==",
    "AA==\n",
    "A===",
    "====",
]


def generate_edge_case_market(seed, adverts=150):
    """Generate a small, dense dataset with nulls, duplicates, ties, chains and extreme coordinates."""
    rng = random.Random(seed)
    builder = SourceTableBuilder()
    pages = _add_edge_case_loads(rng, builder)
    codes = rng.sample(range(40, 40 + 3 * adverts), adverts)
    for code in [*codes, None, None]:
        _add_edge_case_advert(rng, builder, code, pages)

    review_codes = [*codes, 7, 8]
    feeds = ["reviewed_duplicates", "additional_duplicates"]
    groups = [rng.sample(review_codes, rng.randint(1, 3)) for _ in range(adverts // 5)]
    groups += [codes[n : n + 2] for n in range(8)] + [
        rng.sample(review_codes, adverts // 8)
    ]
    for group_id, members in enumerate(groups, 90):
        for code in members + rng.sample(members, rng.random() < 0.3):
            builder.group(
                group_id, code, feed=rng.choice(feeds), upload=rng.choice("1239")
            )
    builder.group(None, *rng.choices(codes[-12:], k=8), None).group(91, None)
    if seed % 3 == 2:
        builder.group(5, None)
    distinct_pairs = [
        rng.choices([*review_codes, None], k=2) for _ in range(adverts * 2)
    ]
    for pair in [
        *distinct_pairs,
        (codes[8], codes[0]),
        (codes[0], codes[8]),
        (codes[1], codes[1]),
    ]:
        builder.different(*pair, upload=rng.choice("1239"))

    for index, payload in enumerate(_MESSAGES):
        builder.add(
            "refresh_messages",
            message_id=str(index),
            publish_time=make_timestamp(1),
            data=payload,
        )
    for rows in builder.rows.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return builder


def _add_edge_case_loads(rng, builder):
    """Add five weeks of loads with gaps, and return each scrape's day number and page IDs."""
    scrapes = [(n, 6) for n in (1, 2, 3, 8, 9, 10, 16, 23, 30, 31, 32, 33)] + [
        (2, 18),
        (33, 18),
    ]
    load_timestamps = {scrape: [make_timestamp(*scrape)] for scrape in scrapes}
    load_timestamps[9, 23] = [make_timestamp(9, 23.9), make_timestamp(10, 0.1)]
    load_timestamps[14, 6] = [make_timestamp(16, 12)]
    load_timestamps[20, 6], load_timestamps[21, 6] = [None], []
    builder.add("loads", load_id="9999999999", status=0, inserted_at=make_timestamp(35))

    pages = []
    for (day_number, hour), timestamps in sorted(load_timestamps.items()):
        load_id = str(make_timestamp(day_number, hour).timestamp())
        for inserted_at in timestamps:
            status = rng.choice([0, 0, 1, None])
            builder.add(
                "loads", load_id=load_id, status=status, inserted_at=inserted_at
            )
        page_ids = [
            builder.add(
                "result_pages",
                _dlt_load_id=load_id,
                alert_name=rng.choice(["north", "north", "North", None]),
                total=rng.choice([5, 40, None]),
                total_pages=rng.choice([1, 3, None]),
                actual_page=rng.choice([1, 2, None]),
                lower_range_position=0,
                upper_range_position=rng.choice([5, 30, None]),
            )["_dlt_id"]
            for _ in range(4)
        ]
        pages.append((day_number, [*page_ids[:3] * 8, f"lost-{load_id}"]))
    return pages


def _add_edge_case_advert(rng, builder, code, pages):
    def random_coordinates():
        latitude, longitude = rng.choice(_TOWN_COORDINATES)
        if rng.random() < 0.7:
            latitude = max(-90, min(90, latitude + rng.uniform(-0.004, 0.004)))
            jitter = 170 if abs(latitude) > 89 else 0.012
            longitude = (longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180
            longitude = 0.0 if abs(latitude) == 90 else longitude
        candidates = [
            (latitude, longitude),
            (None, longitude),
            (91.0, 0.0),
            (latitude, 181.0),
        ]
        return dict(
            zip(
                ("latitude", "longitude"),
                *rng.choices(candidates, [30, 1, 1, 1]),
                strict=True,
            )
        )

    def random_description():
        words = random.Random(rng.randrange(6)).choices(
            _WORDS, k=rng.choice([19, 20, 60, 61, 64])
        )
        return rng.choice(
            [" ".join(words), "\t".join(words).upper(), rng.choice(_EDGE_CASE_TEXTS)]
        )

    choices = {
        "price": _PRICES,
        AGENCY: _AGENCIES,
        PHONE: [None, "", *map(str, range(250))],
        "operation": ["sale"] * 5 + ["rent"] * 3 + ["Sale", None],
        "property_type": ["flat"] * 5 + ["chalet", None],
        "province": ["East", "West", None],
        "municipality": ["Avel"] * 4 + ["AVEL", None],
        "size": [80.0] * 8 + [81.5, 0.0, None],
        "rooms": [2] * 8 + [0, None],
        "bathrooms": [1, 2, None],
        "status": ["good", None],
        "num_photos": [1, 2, None],
        "price_by_area": [None, 0.0, -3.0, 90_000.0, *map(float, range(2000, 2030))],
        "price_drop_value": [None, 0.0, 2000.0, 5000.0],
        "drop_date": [None, make_timestamp(2, 23.5), make_timestamp(3)],
        "favourite": [True, None],
        **{flag: [True, False, None] for flag in AMENITIES.values()},
    }
    values = {name: rng.choice(options) for name, options in choices.items()}
    values |= random_coordinates() | {"description": random_description()}
    start = rng.randrange(-3, len(pages))
    for day_number, page_ids in pages[
        max(start, 0) : max(start + rng.choice([1, 2, 5, 30, 30]), 1)
    ]:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            changed_column = rng.choice(list(choices))
            values[changed_column] = rng.choice(choices[changed_column])
            if rng.random() < 0.05:
                values |= random_coordinates() | {"description": random_description()}
            lineage = {"_dlt_parent_id": rng.choice(page_ids), "_dlt_list_idx": 0}
            top_plus = True if 8 <= day_number <= 23 or day_number == 33 else None
            builder.add(
                "adverts", property_code=code, top_plus=top_plus, **values, **lineage
            )
