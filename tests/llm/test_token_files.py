import shutil
from itertools import accumulate, chain
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homeledger.llm.queries import WORD_VOCABULARY, token_file_contents
from homeledger.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from homeledger.llm.tokens import library_encoder, tokenizer_path
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    (None, "no id"),
    (-5, generate_text(0, 5_000)),
    *enumerate(EDGE_CASE_TEXTS),
    *[(70, "twice")] * 2,
]
ROWS += [(n, generate_text(n, n % 7)) for n in range(100, 300)]
SMALL_BATCH_OPTIONS = {"sequence_length": 16, "batch_sequences": 8}


def tokenize_with_offsets(rows):
    """Return (start offset, doc_id, token IDs) for each row. Rows must be sorted by doc_id."""
    tokenizer = load_reference_tokenizer(WORD_VOCABULARY)
    ids = [[*reference_token_ids(tokenizer, text), 2] for _, text in rows]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    return list(zip(offsets, (doc_id for doc_id, _ in rows), ids, strict=True))


@pytest.fixture(scope="module")
def encode(spark):
    return library_encoder(spark, tokenizer_path(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def written(spark, encode, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = with_conflicting_columns(documents(session, ROWS[::-1]))
    write_token_files(docs, str(output_dir), encode, 2, **SMALL_BATCH_OPTIONS)
    assert len(list(output_dir.glob("shards/*"))) > 1
    return output_dir


def test_documents_round_trip_in_order_despite_orphaned_shard(spark, written):
    shutil.copy(next(written.glob("shards/*")), written / "shards/000000-lost.arrows")
    expected = [
        (start, doc_id, pack_token_ids(ids))
        for start, doc_id, ids in tokenize_with_offsets(ROWS)
    ]
    assert (
        collect_tuples(read_token_files(spark, str(written)), "start", "doc_id", "ids")
        == expected
    )


def test_shard_is_standard_arrow_stream_of_fixed_size_lists(written):
    with pa.ipc.open_stream(next(written.glob("shards/*"))) as stream:
        assert stream.schema.field("input_ids").type == pa.list_(pa.uint32(), 16)
        assert stream.schema.field("attention_mask").type == pa.list_(pa.bool_(), 16)


def test_sequences_support_zero_copy_random_access(written):
    sequences = TokenSequences(str(written))
    fetched = [sequences[i] for i in reversed(range(len(sequences)))][::-1]
    assert all(
        len(ids) == len(mask) == 16 and not ids.flags.owndata for ids, mask in fetched
    )
    unpadded_ids = [ids[mask.to_pylist()].tolist() for ids, mask in fetched]
    assert list(chain(*unpadded_ids)) == list(
        chain(*(ids for *_, ids in tokenize_with_offsets(ROWS)))
    )
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_write_fails_if_output_exists(spark, encode, written):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(written), encode, 2)


def test_write_fails_if_token_id_overflows_dtype(spark, encode, tmp_path):
    with pytest.raises(Exception, match="not in range"):
        write_token_files(
            documents(spark, [(1, "house")]), str(tmp_path), encode, 2, pa.uint8()
        )


def test_empty_input_writes_no_sequences(spark, encode, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encode, 2)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
    assert len(TokenSequences(str(tmp_path))) == 0


def test_sample_token_file_contents_match_reference(spark, data_dir):
    docs = (
        pq.read_table(f"{data_dir}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    tokenized = tokenize_with_offsets([(doc["doc_id"], doc["text"]) for doc in docs])
    expected = [
        (doc_id, start, len(ids), crc32(pack_token_ids(ids)))
        for start, doc_id, ids in tokenized
    ]
    assert collect_tuples(token_file_contents(spark, f"{data_dir}/sf0.001")) == expected
