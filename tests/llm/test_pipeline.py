"""The documents and email address in these tests are synthetic."""

from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from homeledger.llm.queries import BYTE_VOCABULARY
from homeledger.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(999, 80)
CLEAN_ROWS = [
    *((n, generate_text(n, 100 + 40 * n)) for n in range(25)),
    (None, generate_text(25), None),
]
DIRTY_ROWS = [
    (30, generate_text(30).upper()),
    (31, CLEAN_ROWS[20][1]),
    (32, CLEAN_ROWS[24][1] + " Fin."),
    CLEAN_ROWS[3],
    (33, f"{generate_text(33, 300)} {PASSAGE}"),
    (34, f"{PASSAGE} {generate_text(34, 300)}"),
    (35, f"{generate_text(35)} ana@mail.example {generate_text(36)}"),
    *enumerate(EDGE_CASE_TEXTS, 100),
]


@pytest.fixture(scope="module")
def stages(spark):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs = with_conflicting_columns(documents(spark, CLEAN_ROWS + DIRTY_ROWS))
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        results[name] = docs.collect()
    return results


def test_filters_low_quality_documents_then_deduplicates(stages):
    clean_ids = [doc_id for doc_id, *_ in CLEAN_ROWS]
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in stages.items()
    }
    assert ids_by_stage["quality_rules"] == Counter([*clean_ids, 3, 31, 32, 33, 34, 35])
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii_masking"]
        == Counter([*clean_ids, 33, 34, 35])
    )


def test_modifies_only_duplicate_passage_and_email_address(stages):
    originals = {doc_id: text for doc_id, text, *_ in CLEAN_ROWS + DIRTY_ROWS}
    masked_rows = stages["pii_masking"]
    changed = {
        row.doc_id: row.text for row in masked_rows if row.text != originals[row.doc_id]
    }
    assert changed.keys() == {34, 35}
    assert PASSAGE[:300] not in changed[34] and changed[34].endswith(
        generate_text(34, 300)
    )
    assert changed[35] == f"{generate_text(35)} [EMAIL] {generate_text(36)}"
    assert all(row.n_chars == len(row.text) for row in masked_rows)


def test_packing_uses_cleaned_text(stages):
    tokenizer = load_reference_tokenizer(BYTE_VOCABULARY)
    expected = set()
    for row in stages["pii_masking"]:
        ids = [*reference_token_ids(tokenizer, row.text), 1]
        for start in range(0, len(ids), 2048):
            expected.add((row.doc_id, start, pack_token_ids(ids[start : start + 2048])))
    assert {(p.doc_id, p.start, p.ids) for p in stages["packing"]} == expected
    assert all(piece.ids_crc32 == crc32(piece.ids) for piece in stages["packing"])


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
