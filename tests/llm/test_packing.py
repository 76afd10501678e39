import heapq
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeledger.llm.bpe import ByteBpe
from homeledger.llm.packing import (
    assemble_sequences,
    split_documents,
    pack,
    shortest_pack_first,
)
from homeledger.llm.queries import BYTE_VOCABULARY, packed_documents
from homeledger.llm.tokens import tokenizer_path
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


def validate_sequence_lengths(pieces, capacity):
    """Return sequence lengths after checking capacity and that IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def reference_packing(lengths, capacity):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and pack_lengths[0] + length <= capacity:
            heapq.heapreplace(pack_lengths, pack_lengths[0] + length)
        else:
            heapq.heappush(pack_lengths, length)
    return sorted(pack_lengths)


def test_assigns_piece_to_shortest_pack_with_capacity():
    patterns = shortest_pack_first({7: 1, 6: 2, 3: 3, 1: 1}, capacity=10)
    assert sorted((pattern.runs, pattern.count) for pattern in patterns) == [
        (((6, 1), (3, 1)), 1),
        (((6, 1), (3, 1), (1, 1)), 1),
        (((7, 1), (3, 1)), 1),
    ]


@deterministic_settings
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_reference(histogram):
    patterns = shortest_pack_first(histogram, 40)
    pack_lengths = sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    )
    assert pack_lengths == reference_packing(Counter(histogram).elements(), 40)


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(1, 10**10 // length) for length in range(1, 2049)
    }
    patterns = shortest_pack_first(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {
                length: piece_count * pattern.count
                for length, piece_count in pattern.runs
            }
        )
    assert packed_counts == histogram and len(patterns) <= 3 * 2048


def test_packing_skewed_lengths_matches_reference_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, 300 if n % 3 else rng.randint(1, 2048), -1) for n in range(6_000)]
    pieces_df = table(spark, [*rows, *rows[:50]], "rank long, length long, offset long")
    packed_df = pack(pieces_df)
    sequence_lengths = validate_sequence_lengths(packed_df.collect(), 2048)
    assert sorted(sequence_lengths.values()) == reference_packing(
        (p.length for p in pieces_df.collect()), 2048
    )
    assert collect_tuples(packed_df, "rank", "length") == collect_tuples(
        pieces_df, "rank", "length"
    )
    assert collect_tuples(pack(pieces_df.repartition(3))) == collect_tuples(packed_df)


def test_edge_case_token_ids_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 3_000)),
        (None, "no id"),
        *[(51, "twice")] * 2,
    ]
    rows.append((52, " a" * 47))
    bpe = ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY))
    packed_df = pack(
        split_documents(
            with_conflicting_columns(documents(spark, rows)), bpe.encode, 1, 48
        ),
        48,
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df, 0, 48), "sequence_id", "ids")
    )
    actual = Counter()
    for piece in packed_df.collect():
        ids = unpacked(sequences[piece.sequence_id])[piece.offset :][: piece.length]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids] += 1

    tokenizer = load_reference_tokenizer(BYTE_VOCABULARY)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 48])
            for start in range(0, len(ids), 48)
        )
    assert actual == expected
    validate_sequence_lengths(packed_df.collect(), 48)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (0, 1, 3, pack_token_ids([6, 7, 8])),
        (0, 0, 1, pack_token_ids([5])),
        (1, 0, 3, pack_token_ids([1, 2, 3])),
    ]
    packed_df = table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_tuples(assemble_sequences(packed_df, pad_id=9, capacity=6)) == [
        (0, pack_token_ids([5, 6, 7, 8]), [1, 3]),
        (1, pack_token_ids([1, 2, 3, 9, 9, 9]), [3]),
    ]


def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert collect_tuples(pack(table(spark, [], "length long"))) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(0,), (None,), (5,), (9,)], "length long"), capacity=8)


def test_sample_documents_need_at_most_one_percent_padding(spark, data_dir):
    sequence_lengths = validate_sequence_lengths(
        packed_documents(spark, f"{data_dir}/sf0.01").collect(), 2048
    )
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * len(sequence_lengths)
