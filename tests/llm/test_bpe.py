"""Test both encoders against the output of the tokenizers library on each unsplit text."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from homeledger.llm.bpe import ByteBpe, Vocabulary
from homeledger.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_digests
from homeledger.llm.tokens import library_encoder, tokenizer_path
from tests.compare import table, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    deterministic_settings,
    unpacked,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 20_000),
    "z" * 100_001,
    " " * 5_000,
    generate_text(1),
    generate_text(1),
]
FRAGMENTS = [
    "a",
    "b",
    "the",
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "1",
    ".",
    "é",
    "<|endoftext|>",
]


def definition(file_name):
    return json.loads(Path(tokenizer_path(file_name)).read_text("utf-8"))


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(definition(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY))


@deterministic_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(map(unpacked, encoded.to_pylist())) == [
        reference_token_ids(library, t) for t in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


@deterministic_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference(vocabulary, library, ids):
    (text,) = vocabulary.decode(pa.array([pack_token_ids(ids)])).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_encodes_and_decodes_edge_case_long_and_duplicate_texts(spark, bpe, library):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in TEXTS])
    )
    rows = docs_df.select(
        "text", bpe.encode("text"), bpe.decode(bpe.encode("text"))
    ).collect()
    assert len(rows) == len(TEXTS)
    for text, ids, decoded in rows:
        assert (unpacked(ids), decoded) == (
            reference_token_ids(library, text),
            text or "",
        )


def test_handles_null_ids_and_empty_input(spark, bpe):
    assert collect_tuples(table(spark, [(None,)], "ids binary"), bpe.decode("ids")) == [
        ("",)
    ]
    assert collect_tuples(documents(spark, []), bpe.encode("text")) == []


def test_rejects_unsupported_tokenizer_and_out_of_order_merges():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(definition(WORD_VOCABULARY))
    invalid_definition = definition(BYTE_VOCABULARY)
    invalid_definition["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="earlier"):
        Vocabulary(invalid_definition)


@pytest.mark.parametrize("file_name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_segment_caching_preserves_token_ids(spark, file_name):
    tokenizer = load_reference_tokenizer(file_name)
    encode = library_encoder(spark, tokenizer_path(file_name))
    for text, ids in (
        documents(spark, enumerate(TEXTS)).select("text", encode("text")).collect()
    ):
        assert unpacked(ids) == reference_token_ids(tokenizer, text)


def test_text_is_not_split_when_tokenizer_merges_across_words(spark, tmp_path):
    cross_word_model = models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    Tokenizer(cross_word_model).save(str(tmp_path / "across.json"))
    encode = library_encoder(spark, str(tmp_path / "across.json"))
    assert collect_tuples(documents(spark, [(1, "a a a")]), encode("text")) == [
        (pack_token_ids([2, 2, 0]),)
    ]


def test_sample_document_digests_match_reference(spark, data_dir, library):
    def build_expected_row(doc):
        ids = reference_token_ids(library, doc["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    docs = pq.read_table(f"{data_dir}/sf0.001/documents.parquet").to_pylist()
    assert collect_tuples(bpe_digests(spark, f"{data_dir}/sf0.001")) == sorted(
        map(build_expected_row, docs)
    )
