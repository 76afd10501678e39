"""Jobs that run each operator with its production settings on a directory of Parquet tables.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html. These
jobs report on every row, with digests in place of large outputs, so that runs can be compared.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.bpe import ByteBpe
from homeledger.llm.html.extraction import extract_main_text
from homeledger.llm.mentions import BASE_KINDS
from homeledger.llm.packing import split_documents, pack
from homeledger.llm.pii import find_personal_data
from homeledger.llm.quality import evaluate_document_quality
from homeledger.llm.simhash import near_duplicate_groups
from homeledger.llm.substrings import remove_repeated_passages
from homeledger.llm.token_files import read_token_files, write_token_files
from homeledger.llm.tokens import id_count, library_encoder, tokenizer_path
from homeledger.llm.warc.archive import archive_inventory, archive_pages
from homeledger.sources.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 1
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_END_ID = 2

# DuckDB SQL equivalent of ``archived_pages``, run against ``pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_page, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces of at most 2048 ids, each with its CRC-32."""
    bpe = ByteBpe(docs.sparkSession, tokenizer_path(BYTE_VOCABULARY))
    pieces = split_documents(docs, bpe.encode, PACKING_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences."""
    return pack(document_pieces(read_table(spark, sf_dir, "documents")).drop("ids"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each document and return its token count and the SHA-256 of its ids and text."""
    bpe = ByteBpe(spark, tokenizer_path(BYTE_VOCABULARY))
    docs = read_table(spark, sf_dir, "documents")
    round_tripped = docs.select("doc_id", bpe.round_trip("text").alias("both")).select(
        "doc_id", "both.*"
    )
    return round_tripped.select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, language reference distances and ``kept`` flag."""
    return evaluate_document_quality(read_table(spark, sf_dir, "documents"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and CRC-32."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    encode = library_encoder(spark, tokenizer_path(WORD_VOCABULARY))
    write_token_files(docs, output_dir, encode, TOKEN_FILE_END_ID, id_type=pa.uint16())
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, sf_dir, "pages"), output_dir)
    return archive_inventory(spark, output_dir)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, plus base-kind counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus from each document, and report the removals."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, with_report=True)
