"""All sites and articles in these tests are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeledger.llm.html.dom import parse
from homeledger.llm.html.extraction import extract_main_text
from homeledger.llm.html.wrapper import extract_articles
from tests.compare import table, collect_tuples
from tests.llm.corpus import (
    generate_text,
    deterministic_settings,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOTICE = generate_text(9_000, 150)
MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href>",
    "</a>",
    "<li>",
    "<td>",
    "<![",
    "<!--",
    "<",
]
MARKUP += [
    "<script>",
    "<h1>",
    "<article>",
    "<nav>",
    "<br>",
    "&#x110000;",
    "&amp",
    "word ",
    ">",
]


def article(number):
    return [
        f"Headline {number}",
        *(generate_text(10 * number + n, 25) for n in range(1 + number % 5)),
    ]


def unlabelled_page(number):
    """Build a page with no semantic sectioning tags or descriptive class names."""
    headline, *paragraphs = article(number)
    links = "".join(
        f'<li><a href="/{n}">{generate_text(number + n, 6)}</a>' for n in range(8)
    )
    banner = f"<div><p>{generate_text(7_000 + number, 12)}</p></div>" * (number % 2)
    replies = "".join(
        f"<div class=c7><p>{generate_text(number + n, 14)}</div>"
        for n in range(number % 4)
    )
    return (
        f"<html><body><div><ul>{links}</ul></div>{banner}<div class=k1><p>{NOTICE}</p></div>"
        f"<div class=k2><h1>{headline}</h1><div class='t post-{number}'><p>{'<p>'.join(paragraphs)}"
        f"<p>Thank you for reading.</p></div><div class=r>{replies}</div></div><div>Imprint</div>"
    )


def extract_texts(*pages):
    return extract_articles(list(map(parse, pages)))


def test_learned_template_removes_boilerplate_missed_on_single_page():
    pages = list(map(unlabelled_page, range(12)))
    assert extract_texts(*pages) == [
        "\n\n".join(article(number)) for number in range(12)
    ]
    assert NOTICE in extract_texts(pages[0])[0]


def test_page_without_article_returns_empty_text():
    pages = list(map(unlabelled_page, range(12)))
    assert (
        extract_texts(*pages, unlabelled_page(13).partition("<div class=k2>")[0])[-1]
        == ""
    )


def test_extracts_full_multipart_article_despite_longer_comments():
    def build_page(number):
        headline, first, *rest = article(number)
        parts = f"<div class=a><p>{first}</div><div class=b>Buy {number}!</div>"
        parts += f"<div class=a><p>{'<p>'.join(rest)}</div>"
        comments = "".join(
            f"<div><p>{generate_text(90 * number + n, 30)}</div>" for n in range(6)
        )
        return f"<div class=c><h1>{headline}</h1>{parts}</div><div class=d>{comments}</div>"

    numbers = [n for n in range(20) if n % 5 > 2]
    assert extract_texts(*map(build_page, numbers)) == [
        "\n\n".join(article(n)) for n in numbers
    ]


def test_removes_explicitly_marked_boilerplate_from_single_page():
    page = """<!DOCTYPE html><head><title>Site</title><style>p{}</style></head>
        <body class="has-sidebar"><form id=frame><header><h1>Logo</h1></header><nav>Home</nav>
        <div id=cookieBanner>We use cookies.</div><script>var t="</p>";</script><main><article>
        <header><h1><a href=/>Tom &amp; Jerry</a></h1></header>
        <p>One <b>bo</b>ld,\n\t <a href=x>linked</a> line<br>goes&#32;on.<p>Caf&eacute; <!-- no -->
        <div class="ad-slot">Buy!</div><ul><li>First<li>Second</ul><p hidden>Unseen</p>
        <form><label>Mail</label>Sign up</form>
        <section><article>A reader says so.</article></section>
        </article></main><aside>More</aside><footer>Imprint</footer></form>"""
    blocks = [
        "Tom & Jerry",
        "One bold, linked line goes on.",
        "Café",
        "First",
        "Second",
    ]
    assert extract_texts(page) == ["\n\n".join(blocks)]


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_boilerplate():
    articles = [article(3)] * 9 + [article(6)]
    articles += [[*article(number), "A much quoted line."] for number in (4, 5)]
    pages = [
        f"<div><h1>{title}</h1><p>{'<p>'.join(rest)}</div>" for title, *rest in articles
    ]
    assert extract_texts(*pages) == list(map("\n\n".join, articles))
    assert extract_texts(*pages[:2]) == ["\n\n".join(article(3))] * 2


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1, max_size=4))
def test_malformed_html_yields_whitespace_normalized_blocks(pages):
    for text in extract_texts(*pages):
        blocks = text.split("\n\n") if text else []
        assert all(block == " ".join(block.split()) != "" for block in blocks)


def test_decodes_very_long_character_references():
    assert extract_texts(f"&#{'0' * 5_000}65;&#{'9' * 5_000};") == ["A\ufffd"]


def test_handles_very_deep_and_very_wide_dom_trees():
    deep = "<div>" * 20_000 + "Deep text"
    wide = "".join(
        f"<div class=w{chr(0x4E00 + n)}>Line {n}</div>" for n in range(5_000)
    )
    texts = extract_texts(deep, wide, wide.replace("Line", "Row"))
    assert [len(text.split("\n\n")) for text in texts] == [1, 5_000, 5_000]


def test_splits_large_host_into_cohorts_and_preserves_edge_case_rows(spark):
    rows = [
        (n, f"https://WWW.news.example:8080/{n}", unlabelled_page(n)) for n in range(90)
    ]
    expected_rows = [(n, url, "\n\n".join(article(n))) for n, url, _ in rows]
    edge_cases = [
        (None, None, "Lost"),
        (91, "no url", "Lost"),
        *[(92, "http://a.example", "Twice")] * 2,
    ]
    edge_cases += [
        (93, "http://b.example", ""),
        (94, "http://c.example", generate_text(1, 100_000)),
    ]
    rows += [(*page, f"<p>{text}") for *page, text in edge_cases] + [
        (95, "http://b.example", None)
    ]
    pages_df = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    expected_df = table(
        spark, [*expected_rows, *edge_cases, (95, "http://b.example", "")], PAGE_SCHEMA
    )
    assert collect_tuples(
        extract_main_text(pages_df, cohort_pages=30)
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(
    "schema", [PAGE_SCHEMA, "page_id string, url string, html string"]
)
def test_empty_input_returns_no_rows(spark, schema):
    assert collect_tuples(extract_main_text(table(spark, [], schema))) == []
