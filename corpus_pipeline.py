"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All but the last preserve the input schema and
update ``n_chars`` when the text changes. Each result is materialized to shared storage, so losing
an executor never recomputes an earlier stage.

Null ids, languages and texts, duplicate rows and extra columns are all allowed; see each stage's
operator for how they are handled. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.packing import pack
from homeledger.llm.pii import mask_personal_data
from homeledger.llm.quality import filter_documents_by_quality
from homeledger.llm.queries import document_pieces, read_table
from homeledger.llm.simhash import drop_near_duplicates
from homeledger.llm.substrings import remove_repeated_passages
from homeledger.sources.scratch import materialize_and_clean_up


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or atypical for their language."""
    return filter_documents_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, then drop empty documents."""
    return _with_char_count(remove_repeated_passages(docs)).filter(F.col("n_chars") > 0)


def pii_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders that name their type."""
    return _with_char_count(mask_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's ids and position in 2048-token sequences."""
    return pack(document_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("pii_masking", pii_masking),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
