"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest

from homeledger.llm.mentions import BASE_KINDS
from homeledger.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from tests.compare import table, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


REFERENCE_PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) <= 255,
    ),
    (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
]
FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "🏠",
    "é",
    "\n",
    "0",
    "255",
    "256",
]
FRAGMENTS += [
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
    "x@y.example",
    "00000000000",
]


def reference_spans(text):
    matches = [
        (match.start(), rank, match.end())
        for rank, (pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((BASE_KINDS[rank], start, end) for start, rank, end in sorted(matches))


def collect_spans(spans_df, kinds):
    return [
        (
            doc_id,
            tuple(
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in kinds
            ),
        )
        for doc_id, spans in spans_df.collect()
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "+4111111111111111",
        "1.2.3.4.5.6.7.8 999.1.2.3.4",
    ]
    rows = [*enumerate(texts), (None, texts[1]), (None, texts[2]), (3, texts[3])]
    actual = collect_spans(
        find_personal_data(with_conflicting_columns(documents(spark, rows))), BASE_KINDS
    )
    assert Counter(actual) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_masking_handles_overlaps_edge_cases_and_long_inputs(spark):
    cases = [
        ("é🏠 ana@mail.example, 10.0.0.1", "é🏠 [EMAIL], [IP]"),
        ("+3782 822463 10005 or 4111-1111-1111-1111!", "[PHONE] or [CARD]!"),
        (
            'password=hunter2222 token = "0a1b2c3d4e"',
            'password=[SECRET] token = "[SECRET]"',
        ),
        ("é a@b.example " * 20_000, "é [EMAIL] " * 20_000),
        *(
            (text, text)
            for text in (
                "x" * 300_000 + "@",
                "1 " * 100_000,
                "Version 2.0",
                generate_text(1),
            )
        ),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    input_rows, expected_rows = (
        [(None, case[i]) for case in [*cases, cases[0]]] for i in (0, 1)
    )
    masked_df = mask_personal_data(
        with_conflicting_columns(documents(spark, input_rows)).drop("n_chars")
    )
    assert collect_tuples(masked_df) == collect_tuples(
        with_conflicting_columns(documents(spark, expected_rows)).drop("n_chars")
    )


def test_masks_entire_value_assigned_to_credential_keyword(spark):
    # These credentials are synthetic test data.
    cases = [
        ("é🏠 pwd=abc123", "é🏠 pwd=[SECRET]"),
        ("Use password=correcthorse.", "Use password=[SECRET]."),
        ("(DB_PASSWD: p$ß,w#rd!) next", "(DB_PASSWD: [SECRET]) next"),
        ('{"secret": "two \\" words"}', '{"secret": "[SECRET]"}'),
        ('{"token":7,"a":1}', '{"token":[SECRET],"a":1}'),
        ("?token=a&user=b&api-key=c", "?token=[SECRET]&user=b&api-key=[SECRET]"),
        ("secret: pwd => 'x y'", "secret: [SECRET] => '[SECRET]'"),
        ("pwd=1234 5678 or pwd='open", "pwd=[SECRET] or pwd='[SECRET]"),
        ("pwd=ana@mail.example pwd=x!10.0.0.1!y", "pwd=[EMAIL] pwd=[SECRET]"),
        ("pwd=" + "x." * 100_000, "pwd=[SECRET]."),
        *(
            (text, text)
            for text in ("a password is needed", "pwd=", '{"pwd":"","a":"b"}')
        ),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    masked_texts = dict(collect_tuples(mask_personal_data(docs), "doc_id", "text"))
    assert masked_texts == dict(enumerate(expected for _, expected in cases))


def test_masks_known_values_in_any_format_except_inside_longer_words(spark):
    # These names and numbers are synthetic test data.
    values = [
        "482913",
        " Zoë O'Vale ",
        "kestrel",
        "#7",
        "山田",
        "a@b.example",
        "",
        None,
    ]
    cases = [
        ("🏠 Customer 482913, not 4829130", "🏠 Customer [IDENTIFIER], not 4829130"),
        (
            "Zoë O'Vale (kestrel) saw kestrels",
            "[IDENTIFIER] ([IDENTIFIER]) saw kestrels",
        ),
        ("山田さん #71 a@b.example #7", "[IDENTIFIER]さん #71 [EMAIL] [IDENTIFIER]"),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    config = BootstrapConfig(
        1, known_values=table(spark, [(value,) for value in values], "member string")
    )
    input_rows, expected_rows = (
        [(None, case[i]) for case in [*cases, cases[0]]] for i in (0, 1)
    )
    masked_df = mask_personal_data(
        with_conflicting_columns(documents(spark, input_rows)).drop("n_chars"), config
    )
    assert collect_tuples(masked_df) == collect_tuples(
        with_conflicting_columns(documents(spark, expected_rows)).drop("n_chars")
    )


class TestBootstrapping:
    """Learn the context "call _" from seeds, then "pager _" from the local numbers it matches.

    No seed appears in the "pager _" context, so learning it takes a second iteration.
    """

    TEXTS = [f"Please call +1 555 010 {n:04} today" for n in range(40)]
    TEXTS += [f"Please call 555-01{n:02} today" for n in range(10)]
    TEXTS += [f"My pager 555-01{n:02} beeps" for n in range(10)]
    TEXTS += [
        "My pager PG7781-X beeps",
        "Please call 2024-01-15 today",
        "Member K9-220417 wrote",
    ]
    TEXTS += [f"Order AB{n:06} shipped" for n in range(30)] + [
        "Order 10.0.0.1 shipped"
    ] * 200

    def discovered(self, spark, config):
        spans_df = find_personal_data(documents(spark, enumerate(self.TEXTS)), config)
        return {
            self.TEXTS[doc_id][start:end]
            for doc_id, spans in collect_spans(spans_df, ["identifier"])
            for _, start, end in spans
        }

    @pytest.mark.parametrize(("iterations", "further"), [(1, set()), (2, {"PG7781-X"})])
    def test_each_iteration_adds_identifiers_and_skips_low_confidence_contexts(
        self, spark, iterations, further
    ):
        actual = self.discovered(spark, BootstrapConfig(iterations, min_confidence=0.6))
        assert actual == {f"555-01{n:02}" for n in range(10)} | further

    def test_known_values_are_used_as_seeds(self, spark):
        known_values_df = table(spark, [("K9-220417",), (None,)], "member string")
        assert "K9-220417" in self.discovered(
            spark, BootstrapConfig(1, known_values=known_values_df)
        )
