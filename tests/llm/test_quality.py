import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from homeledger.llm.quality import (
    BASE_COLUMNS,
    jensen_shannon_distance,
    evaluate_document_quality,
    filter_documents_by_quality,
)
from homeledger.llm.queries import quality_verdicts, read_table
from tests.compare import table, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Deliberately low-quality texts that still pass the base rules.
LOW_QUALITY_TEXTS = {
    200: " ".join(word + "$%&" for word in generate_text(200).split()),
    201: generate_text(201).upper(),
    202: " ".join(word for word in generate_text(202, 900).split() if len(word) > 4),
    203: generate_text(203, 400, "de"),
    204: " ".join(str(n * 7919) for n in range(200)),
}
CLEAN_ROWS = [(n, generate_text(n, 60 + 9 * n), "en") for n in range(30)]
CLEAN_ROWS += [(n, generate_text(n, 200, "de"), "de") for n in range(30, 55)]
CLEAN_ROWS += [
    (60, generate_text(60), None),
    (61, generate_text(61, 90, "de"), "rare"),
    (None, generate_text(62), "en"),
]
CLEAN_ROWS += [(63, generate_text(63, 55) + " 4000123412341234", "en"), CLEAN_ROWS[0]]


def jumble(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choices(["a", "b", "é#", " ", " ", "\n", "\r\n", "\t"], k=30 * seed)
    )


ROWS = [
    *CLEAN_ROWS,
    *((doc_id, text, "en") for doc_id, text in LOW_QUALITY_TEXTS.items()),
    (None, LOW_QUALITY_TEXTS[201], None),
]
ROWS += [(300 + n, LOW_QUALITY_TEXTS[200], "en") for n in range(100)]
ROWS += [(800 + n, f"{LOW_QUALITY_TEXTS[200]} {n}", "de") for n in range(100)]
ROWS += [(500 + n, text, "en") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(600 + n, jumble(n), "jumble") for n in range(15)]
ROWS += [(700, generate_text(7, 60_000), "en"), (701, "buy now " * 20_000, "en")]


def base_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_document_quality(with_conflicting_columns(documents(spark, ROWS)))


def test_base_statistics_match_brute_force(verdicts):
    actual = Counter(collect_tuples(verdicts, "doc_id", *BASE_COLUMNS, "base_failed"))
    assert actual == Counter(
        (doc_id, *base_statistics(text)) for doc_id, text, _ in ROWS
    )


def test_rejects_low_quality_text_and_keeps_clean_text_despite_duplicate_skew(verdicts):
    by_id = {row.doc_id: row for row in verdicts.collect()}
    assert [
        row for row in map(by_id.get, LOW_QUALITY_TEXTS) if row.kept or row.base_failed
    ] == []
    assert all(by_id[doc_id].kept for doc_id, *_ in CLEAN_ROWS if doc_id is not None)
    assert not any(row.kept and row.base_failed for row in by_id.values())
    assert by_id[60].word_distance is by_id[61].word_distance is None


@pytest.mark.parametrize("broadcast", [True, False])
def test_quality_results_are_independent_of_other_languages(
    spark, configure, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("homeledger.llm.quality.BROADCAST_DECISIONS", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        *CLEAN_ROWS[:30],
        *((doc_id, LOW_QUALITY_TEXTS[doc_id], "en") for doc_id in (202, 203)),
    ]
    rows += [
        (doc_id, LOW_QUALITY_TEXTS[204], "en")
        for doc_id in [300, 301, None, *[302] * 37]
    ]
    german_rows = [(1_000 + n, f"wort {n}", "de") for n in range(45_000)]

    def evaluate_corpus(corpus):
        results_df = evaluate_document_quality(documents(spark, corpus)).filter(
            "doc_id < 1000"
        )
        return {row.doc_id: row for row in results_df.collect()}

    baseline = evaluate_corpus(rows)
    assert {doc_id for doc_id, row in baseline.items() if row.kept} == set(range(30))
    assert evaluate_corpus(rows + german_rows) == baseline


def test_filtering_preserves_all_columns_and_distinguishes_rows_with_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS[: len(CLEAN_ROWS) + len(LOW_QUALITY_TEXTS) + 1])
    )
    assert collect_tuples(filter_documents_by_quality(docs)) == collect_tuples(
        with_conflicting_columns(documents(spark, CLEAN_ROWS))
    )


def test_jensen_shannon_distance(spark):
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    cases = [
        ([1, 3], [2, 6], 0),
        ([5, 0], [0, 2], 1),
        ([1, 0], [1, 1], partial_overlap_distance),
    ]
    cases_df = table(
        spark,
        [*cases, ([0, 0], [1, 1], None)],
        "p array<long>, q array<long>, d double",
    )
    for actual, expected in collect_tuples(
        cases_df, jensen_shannon_distance(F.col("p"), F.col("q")), "d"
    ):
        assert actual == pytest.approx(expected)


def test_quality_results_agree_with_held_out_labels(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.01"
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    grouped_by_label = labelled_df.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(
        collect_tuples(grouped_by_label.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
