"""Vectorized byte-level BPE that merges all words in a block using a pair occurrence index.

Each task processes its partition in size-limited blocks and stores a block's distinct words as one
linked list of symbols. The index maps the rank of each mergeable pair to its positions. Merges are
applied in ascending rank order, to all positions at once, and the new pairs that a merged token
forms with its neighbours are added to the index.
"""

import heapq
import json
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from homeledger.llm.expressions import sanitize_text
from homeledger.llm.tasks import broadcast_with_code, configure_session_for_text
from homeledger.llm.tokens import (
    ID,
    Encoder,
    binary_array,
    byte_view,
    encode_by_segment,
    concat_binary_ranges,
)

# Splits text into words for byte-level BPE. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NONE = -1


class ByteBpe:
    """Encode and decode text with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    ``encode`` and ``decode`` return column expressions, so rows and other columns are unaffected.
    The file is read on the driver and broadcast; its size depends only on the vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str):
        configure_session_for_text(spark)
        config = json.loads(Path(path).read_text("utf-8"))
        self._vocabulary = broadcast_with_code(spark, Vocabulary(config))
        self.encode = Encoder(self._vocabulary)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("string")
        def bpe_decode(sequences: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(sequences)

        return bpe_decode(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using a single Python worker."""
        broadcast_vocab = self._vocabulary

        @F.arrow_udf("ids binary, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return bpe_round_trip(sanitize_text(text))


class Vocabulary:
    """A tokenizer's lookup tables, with methods to encode and decode a block of rows."""

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + i): byte for i, byte in enumerate(non_printable_bytes)
        }

        self.byte_ids = np.array(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        ranked_merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ]
        self.merges = np.array(ranked_merges, np.int32).reshape(-1, 3)
        self.pairs = pd.Index(_pair_key(self.merges[:, 0], self.merges[:, 1]))
        _require_ascending_ranks(ranked_merges, self.byte_ids)

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return encode_by_segment(texts, self._encode_segments)

    def decode(self, sequences: pa.Array) -> pa.Array:
        data, offsets = byte_view(sequences)
        clipped_ids = np.minimum(data.view(ID), len(self.spellings) - 1)
        text_bytes = concat_binary_ranges(
            self.spellings.take(clipped_ids), offsets // ID.itemsize
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        data, offsets = byte_view(segments)
        symbols = self.byte_ids[data]
        word_starts, special_tokens = self._split_words(segments)
        for word_index, special_id in special_tokens:
            symbols[word_starts[word_index] : word_starts[word_index + 1]] = _NONE
            symbols[word_starts[word_index]] = special_id
        _PairIndex(self, symbols, word_starts).merge_all()
        token_positions = np.flatnonzero(symbols != _NONE)
        return binary_array(
            symbols[token_positions].astype(ID),
            np.searchsorted(token_positions, offsets),
        )

    def _split_words(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return word boundaries as byte offsets, and (word index, id) for each special token."""
        data, _ = byte_view(segments)
        joined_text = data.tobytes().decode()
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        if substitutions := _build_unicode_substitutions(joined_text):
            texts = [text.translate(substitutions) for text in texts]
        special_tokens = []
        if self.special.search(joined_text):
            words = list(chain.from_iterable(map(self._words_and_specials, texts)))
            ids = map(self.special_ids.get, words)
            special_tokens = [
                (i, token_id) for i, token_id in enumerate(ids) if token_id is not None
            ]
        else:
            words = chain.from_iterable(map(_PRETOKENIZE_PATTERN.findall, texts))
        lengths = np.fromiter(chain([0], map(len, words)), np.int64)
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return char_starts[lengths.cumsum()], special_tokens

    def _words_and_specials(self, text: str) -> list[str]:
        parts = enumerate(self.special.split(text))
        return [
            word
            for i, part in parts
            for word in ([part] if i % 2 else _PRETOKENIZE_PATTERN.findall(part))
        ]


class _PairIndex:
    """A doubly linked list of symbols, with an index from merge rank to pair positions.

    Positions invalidated by a merge stay in the index and are filtered when their rank is processed.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, word_starts: np.ndarray
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.before[word_starts[:-1]] = _NONE
        self.after[word_starts[1:] - 1] = _NONE
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(np.flatnonzero(self.after != _NONE).astype(np.int32))

    def merge_all(self) -> None:
        """Merge ``symbols`` in place, leaving each token at its first byte and ``_NONE`` elsewhere."""
        symbols = self.symbols
        before = self.before
        after = self.after
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            left_id, right_id, merged_id = self.vocabulary.merges[rank]
            left_pos = np.concatenate(self.positions.pop(rank))
            left_pos = left_pos[symbols[left_pos] == left_id]
            right_pos = after[left_pos]
            left_pos = left_pos[(right_pos != _NONE) & (symbols[right_pos] == right_id)]
            if not len(left_pos):
                continue
            if left_id == right_id:
                left_pos = self._without_overlaps(np.sort(left_pos))
            right_pos = after[left_pos]
            next_pos = after[right_pos]
            symbols[left_pos], symbols[right_pos], after[left_pos] = (
                merged_id,
                _NONE,
                next_pos,
            )
            has_next = next_pos != _NONE
            before[next_pos[has_next]] = left_pos[has_next]
            prev_pos = before[left_pos]
            prev_pos = prev_pos[(prev_pos != _NONE) & (symbols[prev_pos] != merged_id)]
            self._list_pairs(np.concatenate([prev_pos, left_pos[has_next]]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs(self, positions: np.ndarray) -> None:
        keys = _pair_key(self.symbols[positions], self.symbols[self.after[positions]])
        ranks = self.vocabulary.pairs.get_indexer(keys)
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:end])


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 24 | right


def _build_unicode_substitutions(text: str) -> dict[int, str]:
    """Map recently added Unicode characters to older substitutes for pre-tokenization.

    The class of a recent character depends on the Unicode version. Each substitute has the class
    that the ``tokenizers`` library assigns to the original character.
    """

    def find_substitute(char: str) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        return next(
            (
                candidate
                for candidate in "é²"
                if len(pre_tokenize(candidate + char)) == 1
            ),
            "�",
        )

    return {
        ord(c): find_substitute(c) for c in set(text) if unicodedata.category(c) == "Cn"
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Not a plain byte-level BPE tokenizer; use library_encoder for it"
        )


def _require_ascending_ranks(
    merges: list[tuple[int, int, int]], byte_ids: np.ndarray
) -> None:
    known_ids = set(byte_ids.tolist())
    for left_id, right_id, merged_id in merges:
        if (
            left_id not in known_ids
            or right_id not in known_ids
            or merged_id in known_ids
        ):
            raise ValueError("Each merge must make a new token out of two earlier ones")
        known_ids.add(merged_id)
