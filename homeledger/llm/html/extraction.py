"""Spark job that groups pages by host and extracts their main text by wrapper induction."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.expressions import sanitize_text
from homeledger.llm.html.dom import parse
from homeledger.llm.html.wrapper import extract_articles
from homeledger.llm.tasks import configure_session_for_text
from homeledger.operators.joins import broadcast_if_small
from homeledger.sources.scratch import materialize

COHORT_PAGES = 64
COHORT_BYTES = 8 * 2**20

_MAX_BROADCAST_HOSTS = 1_000_000


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = COHORT_PAGES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each input row's id, URL and article ``text``, with boilerplate removed.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_pages`` (fewer for large
    pages), and a wrapper is induced per cohort. This uses every page while spreading large hosts
    across tasks. Duplicate articles are counted once so they are not mistaken for template text.

    A page with no host, or the only page of its host, is extracted using just its own structure and
    markup. Null or empty HTML yields empty text. Duplicate rows are kept; other columns are dropped.
    """
    configure_session_for_text(pages.sparkSession)
    host_pages_df = pages.select(
        F.struct(pages[id_column].alias("id"), pages[url_column].alias("url")).alias(
            "page"
        ),
        extract_host(pages[url_column]).alias("host"),
        sanitize_text(pages[html_column]).alias("html"),
    )
    num_cohorts = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / COHORT_BYTES
    )
    cohort_counts_df = host_pages_df.groupBy("host").agg(
        F.ceil(num_cohorts).alias("cohorts")
    )
    large_hosts_df = broadcast_if_small(
        materialize(cohort_counts_df.filter(F.col("cohorts") > 1)), _MAX_BROADCAST_HOSTS
    )
    page_hash = F.xxhash64("page", "html")
    cohort = F.pmod(page_hash, F.coalesce("cohorts", F.lit(1)))
    schema = f"page {host_pages_df.schema['page'].dataType.simpleString()}, text string"
    return (
        host_pages_df.join(large_hosts_df, "host", "left")
        .select("page", "html", "host", cohort.alias("cohort"))
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", page_hash)
        .mapInArrow(partial(_extract_cohorts, 2 * cohort_pages), schema)
        .select(
            F.col("page.id").alias(id_column),
            F.col("page.url").alias(url_column),
            "text",
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without "www.", or an empty string if the URL has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(sanitize_text(url)), pattern, 1)


def _extract_cohorts(
    most_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        pages, *other_columns = batch.columns
        return zip(
            pages, *(column.to_pylist() for column in other_columns), strict=True
        )

    for (host, _), rows in groupby(
        chain.from_iterable(map(iter_rows, batches)), itemgetter(2, 3)
    ):
        for cohort in batched(rows, most_pages):
            trees = [parse(html) for _, html, *_ in cohort]
            texts = (
                extract_articles(trees)
                if host
                else [extract_articles([tree])[0] for tree in trees]
            )
            yield pa.record_batch(
                {"page": pa.array([page for page, *_ in cohort]), "text": texts}
            )
