"""Tests for table-level jobs not covered by the operator tests. All addresses are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

from homeledger.llm import queries
from tests.compare import table, collect_tuples
from tests.llm.corpus import documents

PAGE_SCHEMA = "page_id long, url string, html string"


def test_personal_data_report_hashes_only_base_spans(spark, tmp_path):
    rows = [(1, "é 10.0.0.1 a@b.example token=abc12345"), (2, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "ip:2:10,email:11:22"
    assert collect_tuples(queries.personal_data_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},secret:29:37",
        ),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_page_text_length_is_measured_in_code_points(spark, tmp_path):
    pages_df = table(
        spark, [(1, None, "<p>&#x1F3E0;<p>é"), (2, None, None)], PAGE_SCHEMA
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_tuples(queries.page_texts(spark, str(tmp_path)))
    assert actual == [(1, None, "🏠\n\né", 4), (2, None, "", 0)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    jobs = [
        queries.quality_verdicts,
        queries.simhash_components,
        queries.personal_data_report,
        queries.deduplicated_texts,
    ]
    with ThreadPoolExecutor() as pool:
        assert (
            list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
            == [[]] * 4
        )
