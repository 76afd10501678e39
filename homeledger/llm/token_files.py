"""Read and write a tokenized corpus as Arrow stream files of fixed-length sequences.

::

    <folder>/manifest/               Parquet: one row per shard, in corpus order
    <folder>/shards/<name>.arrows    Arrow IPC stream: one row per sequence

Documents are packed contiguously, and only a shard's last sequence is padded. ``input_ids`` and
``attention_mask`` are uncompressed fixed-size lists, so a trainer can memory-map them directly.
``doc_ids`` and ``doc_ends`` list the documents that end in a sequence and their end offsets.

Each shard covers one document id range and is written by one task. Every task attempt uses a unique
file name, and Spark commits the manifest row of only one attempt, so orphaned files from a lost
executor are never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.expressions import sanitize_text
from homeledger.llm.tasks import (
    resolve_filesystem,
    configure_session_for_text,
    qualify_path,
)
from homeledger.llm.tokens import ID, Encoder, binary_array, byte_view
from homeledger.sources import files
from homeledger.sources.scratch import materialize

_SHARD_SCHEMA = (
    "shard long, file string, tokens long, sequences long, batch_sequences long, "
    "batch_offsets array<long>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    eos_id: int,
    id_type: pa.DataType = pa.uint32(),
    sequence_length: int = 2048,
    batch_sequences: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new ``folder``.

    Documents are sorted by ascending integer id (nulls first), with ties broken by a hash of the
    text. Duplicate rows are all written. A null or empty text produces only ``eos_id``, and empty
    input produces a manifest with no shards. The job fails if a token id overflows ``id_type`` or
    the folder already has a manifest.
    """
    spark = docs.sparkSession
    configure_session_for_text(spark)
    folder = qualify_path(spark, folder)
    if "manifest" in files.list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds token files")

    def write_shard(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        documents = (
            (batch["id"], encoder.encode_block(batch["text"]))
            for batch in input_batches
        )
        batches = _iter_sequence_batches(
            documents, eos_id, id_type, sequence_length, batch_sequences
        )
        if first_batch := next(batches, None):
            shard = TaskContext.get().partitionId()
            file = f"shards/{shard:06d}-{uuid4().hex}.arrows"
            stats = _write_stream(f"{folder}/{file}", first_batch, batches)
            yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file, **stats}])

    # Sort before encoding, because range partitioning recomputes its input to sample the bounds.
    sort_keys = ["id", F.xxhash64("text")]
    shards = materialize(
        docs.select(
            docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text("text"))
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    # The unpartitioned window is safe: its input has only one row per shuffle partition.
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, ids) per document, where ``start`` is its corpus-wide token offset."""
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_documents, folder), "doc_id long, start long, ids binary"
    )


class TokenSequences:
    """Random-access training dataset that does not require Spark.

    Item ``n`` is the (input ids, attention mask) of sequence ``n``. For a local or mounted folder,
    the ids are a zero-copy view of the memory-mapped file.
    """

    def __init__(self, folder: str):
        self._store, self._folder = resolve_filesystem(folder)
        manifest = pq.read_table(f"{self._folder}/manifest", filesystem=self._store)
        self._shards = manifest.sort_by("start")
        self._firsts = np.cumsum([0, *self._shards["sequences"].to_pylist()])

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = np.searchsorted(self._firsts, index, side="right") - 1
        (shard,) = self._shards.slice(shard_index, 1).to_pylist()
        batch_index, row = divmod(
            index - self._firsts[shard_index], shard["batch_sequences"]
        )
        with self._store.open_input_file(f"{self._folder}/{shard['file']}") as file:
            schema = pa.ipc.read_schema(file)
            file.seek(shard["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(file), schema)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _iter_sequence_batches(
    documents: Iterator[tuple[pa.Array, pa.Array]],
    eos_id: int,
    id_type: pa.DataType,
    seq_len: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Pack (doc ids, token ids) arrays into sequence batches. Only the last may be partial."""
    batch_tokens = seq_len * batch_sequences
    ids = np.empty(0, ID)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for new_doc_ids, encoded in documents:
        data, offsets = byte_view(encoded)
        text_ends = offsets[1:] // ID.itemsize
        ends = np.concatenate(
            [ends, len(ids) + text_ends + np.arange(len(text_ends)) + 1]
        )
        ids = np.concatenate([ids, np.insert(data.view(ID), text_ends, eos_id)])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= batch_tokens:
            num_docs = np.searchsorted(ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens],
                ends[:num_docs],
                doc_ids[:num_docs],
                id_type,
                seq_len,
            )
            ids = ids[batch_tokens:]
            ends = ends[num_docs:] - batch_tokens
            doc_ids = doc_ids[num_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, ends, doc_ids, id_type, seq_len)


def _build_sequence_batch(
    ids: np.ndarray,
    ends: np.ndarray,
    doc_ids: pa.Array,
    id_type: pa.DataType,
    seq_len: int,
) -> pa.RecordBatch:
    padding = (0, -len(ids) % seq_len)
    padded = np.pad(ids, padding)
    mask = np.pad(np.ones(len(ids), bool), padding)
    bounds = np.searchsorted(ends, np.arange(0, len(padded) + 1, seq_len), side="right")
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(
            pa.array(padded).cast(id_type), seq_len
        ),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
        "doc_ids": pa.ListArray.from_arrays(bounds, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            bounds, pa.array((ends - 1) % seq_len + 1, pa.int32())
        ),
    }
    return pa.record_batch(columns)


def _write_stream(
    uri: str, first_batch: pa.RecordBatch, remaining: Iterator[pa.RecordBatch]
) -> dict:
    fs, path = resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    num_tokens = 0
    num_sequences = 0
    offsets = [first_batch.schema.serialize().size]
    with fs.open_output_stream(path) as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], remaining):
            writer.write_batch(batch)
            num_tokens += batch["attention_mask"].values.true_count
            num_sequences += batch.num_rows
            offsets.append(file.tell())
    return {
        "tokens": num_tokens,
        "sequences": num_sequences,
        "batch_sequences": first_batch.num_rows,
        "batch_offsets": offsets[:-1],
    }


def _read_documents(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    for shard in chain.from_iterable(rows.to_pylist() for rows in manifest):
        start = shard["start"]
        pending_ids = np.empty(0, ID)
        with fs.open_input_file(f"{root}/{shard['file']}") as file:
            for batch in pa.ipc.open_stream(file):
                sequences, doc_ends = batch["input_ids"], batch["doc_ends"]
                unpadded_ids = sequences.values.filter(
                    batch["attention_mask"].values
                ).to_numpy()
                ids = np.concatenate(
                    [pending_ids, unpadded_ids], dtype=ID, casting="unsafe"
                )
                row_indices = doc_ends.value_parent_indices().to_numpy()
                ends = (
                    row_indices * sequences.type.list_size
                    + doc_ends.flatten().to_numpy()
                )
                bounds = np.append(0, len(pending_ids) + ends)
                yield pa.record_batch(
                    [
                        batch["doc_ids"].flatten(),
                        start + bounds[:-1],
                        binary_array(ids, bounds),
                    ],
                    names=["doc_id", "start", "ids"],
                )
                start, pending_ids = start + bounds[-1], ids[bounds[-1] :]
