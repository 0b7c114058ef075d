"""Test that articles are fully extracted from synthetic pages and that host consensus corrects per-page errors."""

import html
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from claimflow.llm import queries
from claimflow.llm.html_extraction import extract_main_text, find_consensus_paths
from claimflow.llm.page_outline import Outline
from tests.llm.corpus import (
    collect_by_id,
    keeps_extra_columns,
    prose,
    collect_rows,
    read_stored_rows,
    table,
)

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(4))
LONG_TEXT = "The long part of the text goes on and on, far longer than anything else on its page."


def extract_page_text(page: str) -> str:
    outline = Outline.of(page)
    container = outline.best_container()
    return "" if container is None else outline.text_of(container)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>A &amp; B</h1><p>x&lt;y&#33;\n\t z<p>un<b>bro</b>ken<br>line</article>",
            "A & B x<y! z unbroken line",
        ),
        (
            "<title>t</title><script>var p='</p><p>no';</script><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        (
            f"<header>Site</header><nav><ul>{LINKS}</ul></nav><main><p>Body</p></main><footer>Legal notes</footer>",
            "Body",
        ),
        (
            "<article><p>One</p><div class='ad'>Buy</div><aside>More</aside>"
            "<form>Mail <input></form><p>Two</p></article>",
            "One Two",
        ),
        (
            "<article><p>Short.</p></article><div id=comments><article><p>A longer reply.</article></div>",
            "Short.",
        ),
        (
            f"<div><p>Read <a href='/x?a=1>2'>this</a> now.</p><ul>{LINKS}</ul><p hidden>no</p></div>",
            "Read this now.",
        ),
        (
            "<div class=post><h1>Title</h1><div class=entry-content><p>First part.<p>Second part.</div></div>",
            "Title First part. Second part.",
        ),
        (
            "<article><header><h1>T</h1></header>"
            "<section><p>A long first section</section><section>B</section></article>",
            "T A long first section B",
        ),
        (
            "<form><div class='content has-sidebar'><p>Wrapped</p></div></form>",
            "Wrapped",
        ),
        (
            "<table><tr><td>Side<td><p>The wide cell of a layout table.<p>And more.</table>",
            "The wide cell of a layout table. And more.",
        ),
        (
            "<DIV>1 < 2 <svg><path d='m'/><text>icon</text></svg></P></span> cut <a href=\"",
            "1 < 2 cut",
        ),
        ("plain text", "plain text"),
        (
            f"<main><h1>T</h1><section><p>{LONG_TEXT}</section><section id=b><p>Short.</section></main>",
            f"T {LONG_TEXT} Short.",
        ),
        (
            f"<main><p>Lead.</p><div><p>{LONG_TEXT}</div><div><p>End.</div></main>",
            f"Lead. {LONG_TEXT} End.",
        ),
        (
            f"<h1>T</h1><section>{LONG_TEXT}</section><section>Short.</section>",
            f"T {LONG_TEXT} Short.",
        ),
        (
            f"<div class=article-body>{LONG_TEXT}</div><div class=ad>Buy</div><div class=x>Other</div>"
            "<div class=article-body>Short.</div>",
            f"{LONG_TEXT} Short.",
        ),
        (
            f"<div class=row><div class=col-8><p>{LONG_TEXT}</div><div class=col-4><p>About us</div></div>",
            LONG_TEXT,
        ),
        (
            "<div class='col-8 main'><p>Short one.</div><div class='col-4 sidebar'><p>A side text</div>",
            "Short one.",
        ),
        (
            f"<article class='post comments-open'><p>{LONG_TEXT}</article><div>Legal</div>",
            LONG_TEXT,
        ),
        (
            f"<div class='layout sidebar-right'><p>{LONG_TEXT}</p><div class=sidebar>Side</div></div><div>Legal</div>",
            LONG_TEXT,
        ),
        (
            "<article><section id=related-work>Prior.</section><div id=social-impact><h2>Impact</h2><p>Wide.</div>"
            "<div class=related-posts>No</div><section class=ad-leaderboard>No</section>"
            "<div class=newsletter-cta><h3>No</h3><p>No</div>"
            "<section class=user-comments><h2>No</h2><p>No</section></article>",
            "Prior. Impact Wide.",
        ),
        (
            "<article><p>a <span class=hljs-comment># b</span> <span class=ad>no</span></p>"
            "<pre><span class='token comment'>// c</span></pre></article>",
            "a # b // c",
        ),
        ("<div class=cookie-notice>We use cookies</div>", ""),
        ("<article class=a>first</article><article class=b>other</article>", "first"),
        pytest.param(f"a &#{'9' * 5000}; b", "a \ufffd b", id="endless reference"),
        ("<nav>Menu</nav><footer><div>Legal</div></footer>", ""),
        ("", ""),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_page_text(page) == text


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_page_text("<article>" + "<div><b>word " * 50_000) == " ".join(
        ["word"] * 50_000
    )


def make_templated_page(page_id: int, article: str, notice: str = "Short note") -> dict:
    page = f"<body class=p{page_id}><div class=x1>{notice}</div>"
    page += f"<div class=wrap><div class='box-{page_id} wide'><p>{article}</div></div>"
    return {
        "page_id": page_id,
        "url": f"https://User@News.example:8080/{page_id}",
        "html": page,
    }


def test_host_consensus_overrides_per_page_heuristic(spark):
    pages = [make_templated_page(page_id, prose(page_id)) for page_id in range(6)]
    pages += [
        make_templated_page(6, "Tiny.", prose("notice")),
        make_templated_page(7, "", prose("notice")) | {"url": "//news.example"},
    ]
    pages += [
        make_templated_page(8, "Tiny.", "A notice of some length") | {"url": None},
        make_templated_page(9, "") | {"html": None},
    ]
    pages += [
        make_templated_page(10, "") | {"html": "<main>Another template</main>"},
        *[make_templated_page(0, prose(0)) | {"page_id": None}] * 2,
    ]
    pages_df = table(spark, pages, PAGES, clashing=True)
    assert collect_rows(find_consensus_paths(pages_df, min_share=0.25)) == [
        {"host": "news.example", "paths": ["div.wrap div.box-#"]}
    ]

    rows = collect_rows(extract_main_text(pages_df.withColumn("text", pages_df.url)))
    texts = {row["page_id"]: (row["text"], row["consensus"]) for row in rows}
    assert len(rows) == len(pages) and keeps_extra_columns(rows)
    assert texts[0] == texts[None] == (" ".join(prose(0).split()), True)
    assert [texts[page_id] for page_id in range(6, 11)] == [
        ("Tiny.", True),
        ("", True),
        ("A notice of some length", False),
        ("", False),
        ("Another template", False),
    ]


def test_extracts_all_articles_from_host_with_two_templates(spark):
    def make_html(page_id: int) -> str:
        parts = f"<section>{prose(page_id)}</section><section>End.</section>"
        return (
            f"<div class=box>{parts}</div>"
            if page_id < 6
            else f"<div class=box></div><div class=x>{parts}</div>"
        )

    pages = [
        {"page_id": n, "url": f"//news.example/{n}", "html": make_html(n)}
        for n in range(10)
    ]
    pages.append(
        pages[0]
        | {
            "page_id": 10,
            "html": f"<div class=box></div><article>{prose(10)} End.</article>",
        }
    )
    result = collect_by_id(extract_main_text(table(spark, pages, PAGES)), "page_id")
    assert [result[n]["text"] for n in range(11)] == [
        " ".join([*prose(n).split(), "End."]) for n in range(11)
    ]
    assert [result[n]["consensus"] for n in range(11)] == [True] * 10 + [False]


def test_consensus_matches_reference_counts_and_breaks_ties_alphabetically(spark):
    rng = random.Random(0)
    host_classes = [
        (f"host{rng.randrange(12)}", rng.choice("aaabbcde")) for _ in range(150)
    ]
    host_classes += [("tied", name) for name in "zzyy"]
    pages = [
        {"url": f"//{host}", "html": f"<article class={name}>Text</article>"}
        for host, name in host_classes
    ]
    pages_per_host = Counter(host for host, _ in host_classes)
    expected = {}
    for (host, name), count in sorted(
        Counter(host_classes).items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= max(2, 0.2 * pages_per_host[host]):
            expected.setdefault(host, []).append(f"article.{name}")
    assert {
        row["host"]: row["paths"]
        for row in collect_rows(find_consensus_paths(table(spark, pages, PAGES)))
    } == expected
    assert expected["tied"] == ["article.y", "article.z"]


def test_extracts_article_element_from_sample_pages(spark, data_root):
    result = collect_by_id(
        queries.extract_page_texts(spark, f"{data_root}/sf0.01"), "page_id"
    )
    for page in read_stored_rows(f"{data_root}/sf0.01", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (
            result[page["page_id"]]["text"],
            result[page["page_id"]]["n_chars"],
        ) == (text, len(text))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(table(spark, [], PAGES))) == []
