from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeledger.llm.substrings import find_chunk_boundaries, remove_repeated_passages
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    deterministic_settings,
    with_conflicting_columns,
)

PASSAGE = generate_text(1_000, 55)
PHRASE = generate_text(1_001, 12)
UNSPACED = "".join(chr(0x4E00 + n * 37 % 2_000) for n in range(300))
SHARED_PASSAGE_ROWS = [
    (n, f"{generate_text(n, 20 + n)} {PASSAGE} {generate_text(500 + n, 40)}")
    for n in range(100, 160)
]
UNCHANGED_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((n, f"{generate_text(n)} {PHRASE}") for n in range(200, 220)),
]
UNCHANGED_ROWS += [
    (230, generate_text(230, 100_000)),
    *[(231, generate_text(231))] * 2,
    (232, UNSPACED),
]
OTHER_ROWS = [
    (300, generate_text(231)),
    (
        301,
        " ".join(
            [generate_text(301, 100), generate_text(302, 30), generate_text(301, 100)]
        ),
    ),
    (302, f"前{UNSPACED}後"),
    (303, "ha " * 3_000),
    (None, f"{generate_text(304)} {PASSAGE}"),
    (None, generate_text(305)),
]


def chunks(text):
    data = text.encode()
    return [
        data[start:end].decode() for start, end in pairwise(find_chunk_boundaries(data))
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, [*OTHER_ROWS, *SHARED_PASSAGE_ROWS[::-1], *UNCHANGED_ROWS])
    )


@pytest.fixture(scope="module")
def cleaned(docs):
    return remove_repeated_passages(docs, with_report=True)


@deterministic_settings
@given(st.text(max_size=400) | st.text("ab é\n", max_size=400))
def test_chunks_respect_character_boundaries_and_reconstruct_text(text):
    assert "".join(chunks(text)) == text and all(chunks(text))


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2_000)
    before = chunks(text)
    after = chunks(f"{text[:5_000]} new words {text[5_000:]}")
    assert len(set(after) - set(before)) <= 4
    assert 30 <= len(text.encode()) / len(before) <= 50


def test_keeps_duplicate_passage_only_in_first_document(cleaned):
    texts = dict(collect_tuples(cleaned, "doc_id", "text"))
    passage_middle = " ".join(PASSAGE.split()[20:35])
    assert [
        doc_id for doc_id, text in texts.items() if passage_middle in (text or "")
    ] == [100]
    for doc_id, text in SHARED_PASSAGE_ROWS:
        prefix, suffix = text.split(PASSAGE)
        assert texts[doc_id].startswith(prefix[:-20]) and texts[doc_id].endswith(
            suffix[20:]
        )


def test_preserves_clean_edge_case_and_duplicate_rows_and_other_columns(docs, cleaned):
    assert set(UNCHANGED_ROWS) | {OTHER_ROWS[-1], SHARED_PASSAGE_ROWS[0]} <= set(
        collect_tuples(cleaned, "doc_id", "text")
    )
    metadata_df = docs.drop("text")
    assert collect_tuples(cleaned, *metadata_df.columns) == collect_tuples(metadata_df)


def test_deduplicates_exact_copies_internal_repeats_and_text_without_spaces(cleaned):
    texts = dict(collect_tuples(cleaned, "doc_id", "text"))
    assert texts[300] == ""
    assert (
        texts[301].startswith(generate_text(301, 100)) and len(texts[301].split()) < 150
    )
    assert len(texts[302]) < 80 and len(texts[303]) < 200


def test_report_matches_removed_spans_and_byte_counts(cleaned):
    originals = dict([*SHARED_PASSAGE_ROWS, *OTHER_ROWS])
    for row in cleaned.filter("doc_id BETWEEN 100 AND 199 OR doc_id >= 300").collect():
        data = bytearray(originals[row.doc_id].encode())
        for start, end in reversed(row.removed_spans):
            del data[start:end]
        assert data.decode() == row.text
        assert 0 <= len(originals[row.doc_id].encode()) - len(data) == row.removed_bytes
        assert row.repeated_bytes >= max(row.removed_bytes, 1)
