"""Archive web pages as WARC, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.warc.source import read_warc, write_warc
from homeledger.operators.joins import broadcast_if_small
from homeledger.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BROADCAST_DIGESTS = 500_000


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row with a UTF-8 HTML payload, dated ``captured_at`` (default: now).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    integer id is written as a response and the rest as revisits that refer to it. Rows tied for
    that id and pages with smaller payloads are all responses. Null ids sort lowest.

    Null HTML becomes an empty payload, and a page without a URL gets a ``urn:page:`` URI. Empty
    input produces an empty folder.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    captures = pages.select(
        pages[id_column].cast("long").alias("id"),
        F.make_valid_utf8(pages[url_column]).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def build_record_id(page_id_column: str) -> Column:
        name_hash = F.md5(
            F.concat_ws(
                " ", F.lit(date), "digest", F.col(page_id_column).cast("string")
            )
        )
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(
            name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", uuid_template
        )

    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("id")
    )
    page_id = F.col("id").cast("string")
    fallback_url = F.concat_ws("", F.lit("urn:page:"), page_id)
    records = captures.join(
        broadcast_if_small(originals, _MAX_BROADCAST_DIGESTS), "digest", "left"
    )
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": build_record_id("id"),
        "date": F.lit(date),
        "target_uri": F.coalesce(F.nullif("url", F.lit("")), fallback_url),
        "payload_digest": F.concat(F.lit("sha1:"), "digest"),
        "refers_to": F.when(is_revisit, build_record_id("original")),
        "http_status": F.lit(200),
        "http_content_type": F.lit("text/html; charset=utf-8"),
        "headers": F.create_map(
            F.lit(_PAGE_ID_HEADER),
            page_id,
            F.lit("WARC-Profile"),
            F.when(is_revisit, _REVISIT_PROFILE),
        ),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    write_warc(records.withColumns(columns), folder)


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page's id, full payload size, payload SHA-1 and record type.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payloads. A revisit
    inherits them from the referenced response, whose page id is in ``refers_to``. All three are
    null if that response is not in the folder.
    """
    page_id = (
        F.col("headers")[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    )

    def read_records(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        records = read_warc(
            spark, folder, ["record_type", "headers", *columns], where=type_filter
        )
        return records.select(page_id, "record_type", *columns)

    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    raw_responses = read_records("response", "record_id", "payload")
    responses = materialize(raw_responses.withColumns(payload_stats).drop("payload"))
    targets = responses.select(
        "record_id", *payload_stats, F.col("page_id").alias("refers_to")
    )
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = revisits.join(materialize(targets.distinct()), "record_id", "left")
    inventory = resolved.unionByName(responses, allowMissingColumns=True)
    return inventory.select("page_id", *payload_stats, "record_type", "refers_to")
