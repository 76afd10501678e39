"""Near-duplicate detection based only on description text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.columns import CODE
from homeledger.functions.text import hashed_runs, lower_words
from homeledger.operators.similarity import similar_pairs
from homeledger.plans.market import Market, Source

# Shorter texts are placeholders that unrelated homes share.
MIN_WORDS = 20
SHINGLE_SIZE = 3


def similar_descriptions(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """List advert pairs whose latest descriptions share most of their three-word shingles.

    This finds copies regardless of price, agency, position or dates, ignoring case and whitespace.
    """
    latest = Market.open(spark, source).latest("description")
    tokenized = latest.select(CODE, lower_words("description").alias("words"))
    shingles = tokenized.filter(F.size("words") >= MIN_WORDS).select(
        CODE, hashed_runs("words", SHINGLE_SIZE)
    )
    return similar_pairs(shingles, threshold).toDF(
        "first_code", "second_code", "similarity"
    )
