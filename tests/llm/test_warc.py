"""All sites and records in these tests are synthetic. Some archives are deliberately corrupted."""

import gzip
import io
import random
from collections import Counter
from hashlib import sha1

import duckdb
import pytest
from pyspark.sql import functions as F

from homeledger.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from homeledger.llm.warc.archive import archive_inventory, archive_pages
from homeledger.llm.warc.records import WarcFormatError, gzip_member, scan, serialize
from homeledger.llm.warc.source import read_warc, write_warc
from tests.compare import assert_same_rows, get_query_plan, table, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_RECORD = serialize({"WARC-Type": "response"}, b"a record inside a payload")


def make_record(record_type, uri, block):
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:{uri}>",
        "WARC-Date": "2024-01-01",
    }
    headers |= {"WARC-Target-URI": uri} if uri else {}
    is_http = block.startswith((b"HTTP", b"GET"))
    return serialize(
        headers | {"Content-Type": "application/http" if is_http else "text"}, block
    )


def chunked(body):
    return b"3\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        body[:3],
        len(body) - 3,
        body[3:],
    )


ENCODED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\ncontent-encoding:\r\n gzip\r\n\r\n"
RECORDS = [
    make_record("warcinfo", None, b"software: test"),
    make_record(
        "request", "http://a.example/", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"
    ),
    make_record(
        "response",
        "http://a.example/",
        ENCODED_RESPONSE_HEADERS + chunked(gzip.compress(b"hello")),
    ),
    make_record(
        "response", "http://b.example/", ENCODED_RESPONSE_HEADERS + b"already decoded"
    ),
    make_record(
        "response",
        "http://b.example/gone",
        b"HTTP/1.0 404 Not Found\r\n\r\n" + NESTED_RECORD,
    ),
]
PAYLOADS = [b"software: test", b"", b"hello", b"already decoded", NESTED_RECORD]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "sized.warc.gz": b"".join(gzip_member(record, 1) for record in RECORDS),
}


@pytest.fixture
def crawl(tmp_path):
    for name, data in (
        LAYOUTS | {"_unfinished.warc": b"junk", "notes.txt": b"junk"}
    ).items():
        (tmp_path / name).write_bytes(data)
    return str(tmp_path)


@pytest.mark.parametrize("name", LAYOUTS)
def test_scan_decodes_or_skips_payloads_and_rejects_truncated_archive(name):
    assert [record.payload() for record in scan(io.BytesIO(LAYOUTS[name]))] == PAYLOADS
    assert len(list(scan(io.BytesIO(LAYOUTS[name])))) == len(RECORDS)
    with pytest.raises((WarcFormatError, EOFError)):
        list(scan(io.BytesIO(LAYOUTS[name][:-20])))


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(LAYOUTS["sized.warc.gz"]) == LAYOUTS["plain.warc"]


def test_filter_pushdown_matches_spark_filtering(spark, crawl):
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, crawl).drop("headers").toArrow()
    )
    assert unfiltered_df.count() == len(RECORDS) * len(LAYOUTS)
    for condition in [
        "record_type IN ('response', 'request') AND target_uri LIKE 'http://a%'",
        "http_status <> 404 AND content_length > 10 AND length(payload) > 5",
        "NOT (http_status <=> 200) AND target_uri NOT LIKE '%gone' AND refers_to IS NULL",
    ]:
        pushdown_df = spark.read.load(crawl, "warc").filter(condition).drop("headers")
        explicit_filter_df = read_warc(spark, crawl, where=condition).drop("headers")
        assert (
            collect_tuples(pushdown_df)
            == collect_tuples(explicit_filter_df)
            == collect_tuples(unfiltered_df.filter(condition))
            != []
        )
        assert ("Filter (" in get_query_plan(pushdown_df)) == ("payload" in condition)


def test_filters_do_not_leak_between_queries(spark, crawl):
    records_df = read_warc(spark, crawl, ["record_type"])
    assert records_df.filter("record_type = 'request'").count() == len(LAYOUTS)
    assert records_df.count() == len(RECORDS) * len(LAYOUTS)


def test_union_and_self_join_branches_have_independent_filters(spark, crawl):
    records_df = read_warc(
        spark, crawl, ["record_type", "target_uri"], "target_uri LIKE 'http://a%'"
    )
    requests_df, responses_df = (
        records_df.filter(records_df.record_type == t) for t in ("request", "response")
    )
    type_counts = Counter(
        collect_tuples(requests_df.union(responses_df), "record_type")
    )
    assert type_counts == {("request",): len(LAYOUTS), ("response",): len(LAYOUTS)}
    joined_df = requests_df.join(
        responses_df.toDF("reply_type", "target_uri"), "target_uri"
    ).distinct()
    assert collect_tuples(joined_df) == [("http://a.example/", "request", "response")]


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    large_member = gzip_member(
        make_record("resource", "x:large", random.Random(0).randbytes(10**6)), 1
    )
    corrupt_member = large_member[:-9_000] + bytes(9_000)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + LAYOUTS["sized.warc.gz"])
    responses_df = read_warc(spark, str(tmp_path), where="record_type = 'response'")
    assert Counter(collect_tuples(responses_df, "payload")) == Counter(
        (payload,) for payload in PAYLOADS[2:]
    )
    with pytest.raises(Exception, match="Cannot read .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_records_round_trip_through_small_files_in_separate_partitions(
    spark, crawl, tmp_path
):
    columns = ("record_type", "target_uri", "http_status", "payload")
    output_dir = f"{tmp_path}/_copy"
    write_warc(read_warc(spark, crawl), output_dir, file_bytes=1_000)
    reloaded_df = read_warc(spark, output_dir, columns, partition_bytes=1)
    assert collect_tuples(reloaded_df) == collect_tuples(
        read_warc(spark, crawl, columns)
    )
    file_count = len(list(tmp_path.glob("_copy/*")))
    assert (
        reloaded_df.select(F.spark_partition_id()).distinct().count() == file_count > 1
    )


def test_deduplicates_large_payloads(spark, tmp_path):
    large_html = "é" * 500
    below_threshold_html = "x" * 999
    huge_html = NESTED_RECORD.decode() * 50_000
    pages = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, below_threshold_html),
        (21, below_threshold_html),
    ]
    pages += [
        (None, large_html),
        (30, large_html),
        (30, large_html),
        (31, large_html),
        (31, large_html),
        (40, huge_html),
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: forged", "http://é.example/"]
    rows = [(page_id, urls[i % 4], html) for i, (page_id, html) in enumerate(pages)]
    archive_pages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)).coalesce(2),
        str(tmp_path),
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", 31)
            if html == large_html and page_id != 31
            else ("response", None)
        )
        return page_id, len(payload), sha1(payload).hexdigest(), *dedup_fields

    actual = collect_tuples(archive_inventory(spark, str(tmp_path)))
    assert Counter(actual) == Counter(build_expected_row(*page) for page in pages)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/new")
    assert collect_tuples(archive_inventory(spark, f"{tmp_path}/new")) == []


def test_archived_sample_pages_match_reference_sql(spark, data_dir, tmp_path):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.001/pages.parquet").create_view(
            "sample"
        )
        duplicated_pages_sql = (
            "FROM sample UNION ALL SELECT page_id + 1000, url, html FROM sample"
        )
        connection.sql(duplicated_pages_sql).write_parquet(f"{tmp_path}/pages.parquet")
        connection.sql(duplicated_pages_sql).create_view("pages")
        expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)
