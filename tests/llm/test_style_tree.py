"""Tests for main-text extraction on synthetic sites with known article content."""

from __future__ import annotations

import pyarrow as pa
import pytest

from meterflow.llm.page_trees import UNMARKED, parse_page
from meterflow.llm.style_tree import extract_main_text, compute_content_mask
from tests.llm.corpus import (
    collect_sorted,
    generate_text,
    make_df_with_conflicting_columns,
)


def generate_line(seed: int, n_words: int = 30) -> str:
    return " ".join(generate_text(seed, n_words).split())


def extract_texts(spark, pages):
    pages_df = make_df_with_conflicting_columns(
        spark,
        {
            "page_id": pa.array(range(len(pages)), pa.int64()),
            "url": pa.array([url for url, _ in pages], pa.string()),
            "html": pa.array([html for _, html in pages], pa.string()),
            "text": pa.nulls(len(pages), pa.string()),
        },
    )
    rows = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [(row.url, row.n_chars) for row in rows] == [
        (url, len(row.text)) for (url, _), row in zip(pages, rows, strict=True)
    ]
    return [row.text for row in rows]


def test_entropy_alone_detects_boilerplate_per_host(spark):
    def make_page(host, n):
        return f"https://{host}.test/{n}", (
            f'<div class="a"><a href="/">{generate_line(ord(host))}</a> <i>page {n}</i></div>'
            f'<div class="b"><div class="c"><h1>{generate_line(n + 500, 4)}</h1><p>{generate_line(n)}'
            f'<p>Licensed freely.<div class="d">{generate_line(900, 9)}</div></div>'
            f'<div class="e"><div class="f">{generate_line(901, 90)}</div><div class="g">{generate_line(n + 700, 3)}'
        )

    pages = [make_page("x" if n < 3 else "y", n) for n in range(20)]
    assert extract_texts(spark, pages) == [
        f"{generate_line(n + 500, 4)}\n{generate_line(n)}\nLicensed freely."
        for n in range(20)
    ]


def test_uses_markup_when_entropy_is_inconclusive_and_handles_edge_cases(spark):
    def make_page(article_seed, n):
        return (
            f"<title>t</title><header>{generate_line(n + 100)}</header><nav>{generate_line(n + 200)}</nav>"
            f'<div class="page has-sidebar"><article>'
            f"<header><h1>Title {generate_line(article_seed, 3)}</h1></header>"
            f'<p>{generate_line(article_seed)}</p><div class="ad-slot">{generate_line(n + 300)}</div>'
            f'<section id="comments"><article>{generate_line(n + 400, 300)}</article></section></article>'
            f"<aside>{generate_line(n + 500)}</aside><form>Sign up {generate_line(n)}</form></div>"
            f"<footer>{generate_line(n + 600)}"
        )

    urls = ["http://lone.test", None, "http://[broken", *["http://many.test"] * 4]
    pages = [(url, make_page(n, n)) for n, url in enumerate(urls)]
    expected = [
        f"Title {generate_line(n, 3)}\n{generate_line(n)}" for n in range(len(urls))
    ]
    edge_cases = [
        *[("http://copies.test", "<nav>Home</nav><article>Same.</article>", "Same.")]
        * 3,
        ("http://many.test", None, ""),
        ("http://many.test", "", ""),
        ("http://bare.test", "<nav>Only a menu</nav>", ""),
        ("http://deep.test", "<div>" * 3_000 + "deep", "deep"),
        (
            "http://long.test",
            f"<p>{generate_line(1, 9)}</p>" * 20_000,
            "\n".join([generate_line(1, 9)] * 20_000),
        ),
    ]
    assert extract_texts(spark, pages + [row[:2] for row in edge_cases]) == expected + [
        row[2] for row in edge_cases
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a&amp;b &#x41;&nbsp;\n &lt;p&gt;<p>in<b>line</p>rest",
            ["a&b A <p>", "inline", "rest"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- no --><p hidden>no</p>yes<br>two',
            ["yes", "two"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div><![odd]><td>d<td>e",
            ["a", "b", "c", "d", "e"],
        ),
        pytest.param(
            f"&#{'9' * 5_000};&#xD800;", ["\ufffd\ufffd"], id="impossible references"
        ),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [text for _, text in parse_page("site", html)[1]] == blocks


@pytest.mark.parametrize("presentation, stays", [(0.0, False), (0.9, True)])
def test_layout_diversity_prevents_pruning_of_mostly_boilerplate_branch(
    presentation, stays
):
    def make_node(parent, chars, content, **overrides):
        defaults = {
            "role": UNMARKED,
            "has_text": chars > 0,
            "layouts": 1,
            "presentation": 0.0,
        }
        return (
            defaults
            | {"parent": parent, "chars": chars, "content": content}
            | overrides
        )

    branch = make_node(0, 0, 1.0, layouts=20, presentation=presentation)
    nodes = [
        make_node(-1, 900, 1.0),
        branch,
        make_node(1, 90, 0.0),
        make_node(1, 10, 1.0),
    ]
    assert compute_content_mask(nodes, 0.4)[2:] == [False, stays]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
