"""Token id columns and text encoding with the ``tokenizers`` library.

A text's token ids are stored as one binary value of little-endian unsigned 32-bit integers. Spark
copies, slices and hashes binary values in bulk, whereas it processes arrays element by element.
"""

import os
import string
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeledger.llm.expressions import sanitize_text
from homeledger.llm.tasks import broadcast_with_code, configure_session_for_text

ID = np.dtype("<u4")


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
_CLAUSE_END_MASK = _byte_mask(b".,;:!?")
# Leading bytes of characters that are neither whitespace nor the start of a special token.
_WORD_START_MASK = _LETTER_MASK | _byte_mask(
    [*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

_MAX_CACHED_SEGMENTS = 1_000_000
_MAX_CACHED_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 512


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def id_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID.itemsize).cast("long")


def id_slice(ids: Column | str, start: Column, length: Column) -> Column:
    first_byte = (start * ID.itemsize + 1).cast("int")
    return F.substring(ids, first_byte, (length * ID.itemsize).cast("int"))


def repeated_id(token_id: int, count: int = 1) -> Column:
    return F.lit(np.full(count, token_id, ID).tobytes())


class Encoder:
    """Callable that encodes a text column with a broadcast tokenizer, adding no special tokens."""

    def __init__(self, tokenizer: Broadcast):
        self._tokenizer = tokenizer

    def __call__(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null text produces an empty sequence.

        Special tokens that appear literally in the text are encoded as their ids.
        """

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return self.encode_block(texts)

        return encode(sanitize_text(text))

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of non-null texts from within a Python task."""
        return self._tokenizer.value.encode(texts)


def library_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load the tokenizer at ``path`` on the driver, broadcast it and return its encoder.

    The broadcast size is proportional to the vocabulary size.
    """
    configure_session_for_text(spark)
    return Encoder(
        broadcast_with_code(spark, _CachingTokenizer(Path(path).read_text("utf-8")))
    )


def encode_by_segment(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token ids, encoding each distinct segment only once."""
    segments, start_indices = _split_at_word_boundaries(texts)
    dict_array = segments.dictionary_encode()
    return concat_binary_ranges(
        encode(dict_array.dictionary).take(dict_array.indices), start_indices
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return segments aligned to token boundaries and the index of each text's first segment."""
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _WORD_START_MASK[data[1:]]
    is_boundary[1:-1] |= _LETTER_MASK[data[:-1]] & _CLAUSE_END_MASK[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_ranges(values: pa.Array, start_indices: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each range between consecutive ``start_indices``."""
    data, offsets = byte_view(values)
    return binary_array(data, offsets[start_indices])


class _CachingTokenizer:
    """Tokenizer with a bounded cache of token ids for short segments, reused across tasks."""

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def splits_between_words(self) -> bool:
        """Whether the tokenizer also splits at every segment boundary, based on a probe text."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "It's a,b.c;d:e!f?  Two\n 30 é " + " ".join(
            f"{t} x  {t}" for t in added_tokens
        )
        encoded_segments = self._encode_each(
            _split_at_word_boundaries(pa.array([probe]))[0].to_pylist()
        )
        full_encoding = self.tokenizer.encode(probe, add_special_tokens=False)
        segment_ends = np.cumsum(
            [len(segment) // ID.itemsize for segment in encoded_segments]
        )
        word_ends = np.flatnonzero(np.diff([*full_encoding.word_ids, -1])) + 1
        ids_match = (
            b"".join(encoded_segments) == np.array(full_encoding.ids, ID).tobytes()
        )
        return ids_match and bool(np.isin(segment_ends, word_ends).all())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.splits_between_words:
            return encode_by_segment(texts, self._recall)
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [self._encode_each([text])[0] for text in raw_texts], pa.binary()
        )

    def _recall(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        ids = list(map(self.known.get, segments))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            for i, encoded in zip(
                indices, self._encode_each(segments[indices]), strict=True
            ):
                ids[i] = encoded
        for i in cache_misses[: _MAX_CACHED_SEGMENTS - len(self.known)]:
            if len(segments[i]) <= _MAX_CACHED_SEGMENT_BYTES:
                self.known[segments[i]] = ids[i]
        return pa.array(ids, pa.binary())

    def _encode_each(self, segments: Iterable[bytes]) -> list[bytes]:
        texts = [segment.decode() for segment in segments]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return (
            binary_array(np.array(encoding.ids, ID), offsets).to_numpy(False).tolist()
        )
