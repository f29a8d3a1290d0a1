"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

from collections import Counter

import pytest

from gridmorrow.llm.html_extraction import extract_main_text, rank_content_paths
from gridmorrow.llm.html_pages import ParsedPage
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_records

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose(0, 200)
LINKS = "".join(f'<li><a href="/{n}">link number {n}</a>' for n in range(30))


def alone(source: str) -> str:
    page = ParsedPage(source)
    return page.text_of(*page.best_parts())


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<article><h1>A</h1><p><b>b &amp;amp; c<br><p>d&nbsp;\n e<i>f</i>&#233;",
            "A\nb &amp; c\nd efé",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2</p>',
            "1 < 2",
        ),
        (
            f"<header>{LONG_TEXT}</header><nav>{LINKS}</nav><main><p>a</main><footer>{LONG_TEXT}</footer>",
            "a",
        ),
        (
            f'<div class="post"><p>a<div class="ad-slot">x</div><p>b</div><div id="comments">{LONG_TEXT}',
            "a\nb",
        ),
        (
            f"<article><header><h1>A</h1></header><div><p>{LONG_TEXT}</div><aside>x</aside></article>",
            f"A\n{LONG_TEXT}",
        ),
        (
            f"<div class=a><h1>A</h1><div class=b><p>{LONG_TEXT}</div></div><div class=c>small print",
            f"A\n{LONG_TEXT}",
        ),
        (
            f"<div><p>{LONG_TEXT} <a href=x>and a link</a><ul>{LINKS}</ul></div>",
            f"{LONG_TEXT} and a link",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p>a<form><label>x</label></form><p hidden>x<p style='display: none'>x</article>",
            "a",
        ),
        (
            f'<form><div class="has-sidebar"><h1>A</h1><p>{LONG_TEXT}</div></form>',
            f"A\n{LONG_TEXT}",
        ),
        (
            f"<nav>{LINKS}</nav><div class=cookie-notice>{LONG_TEXT}</div><footer>x</footer>",
            "",
        ),
        (
            f"<main><div><h1>A</h1><p>{LONG_TEXT}</div><div><p>{LONG_TEXT} too</div></main>",
            f"A\n{LONG_TEXT}\n{LONG_TEXT} too",
        ),
        (
            f"<main><section><h1>A</h1><p>{LONG_TEXT}</section><div><p>b</div><p>c</main>",
            f"A\n{LONG_TEXT}\nb\nc",
        ),
        (
            f"<section><h1>A</h1><p>{LONG_TEXT}</section><section><p>{LONG_TEXT} too",
            f"A\n{LONG_TEXT}\n{LONG_TEXT} too",
        ),
        (
            f"<section><div>{LONG_TEXT}</div></section><section><div>end</div></section>",
            f"{LONG_TEXT}\nend",
        ),
        (
            f"<table><tr><td><div>about us</div><td><div>{LONG_TEXT}</div><div>end</div></table>",
            f"{LONG_TEXT}\nend",
        ),
        (
            f"<main><article><h1>A</h1><p>{LONG_TEXT}</article><article><p>other</article></main>",
            f"A\n{LONG_TEXT}",
        ),
        (
            f"<article><p>a<article>{LONG_TEXT}</article><div class=mainmenu>x</div></article>",
            "a",
        ),
        (
            f"<table><tr><td>about us<td><p>{LONG_TEXT}<td>small print</table>",
            LONG_TEXT,
        ),
        (
            f"<div class=part>{LONG_TEXT}</div><div class=other>x</div><div class=part>end</div>",
            f"{LONG_TEXT}\nend",
        ),
        (f"a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
        ("just text", "just text"),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(24),
)
def test_extracts_main_text_from_single_page(source, text):
    assert alone(source) == text


def make_non_semantic_page(page_id: int, article: str, comments: str) -> str:
    """Build a page with non-semantic class names and a boilerplate notice longer than some articles."""
    return (
        f'<div class="w"><div class="k{page_id} t"><p>{article}</p></div><div class="u"><p>{comments}</p>'
        f'</div></div><div class="v"><p>{prose(99, 60)}</p></div>'
    )


def test_host_voting_corrects_single_page_extraction_errors(spark, either_join):
    articles = (
        [prose(n, 150) for n in range(12)]
        + ["Short.", ""]
        + [prose(n, 5) for n in range(20)]
    )
    sources = [
        make_non_semantic_page(n, text, prose(n, 400) if n == 12 else "ok")
        for n, text in enumerate(articles)
    ]
    assert alone(sources[12]) != "Short." and alone(sources[-1]) == prose(99, 60)
    articles += [prose(n, 50) for n in range(4)]
    sources += [f"<section><p>{text}</section>" for text in articles[-4:]]
    rows = [
        (n, f"https://News.example:80/{n}", source) for n, source in enumerate(sources)
    ]
    result = collect_records(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows).repartition(2)), "page_id"
    )
    assert [row["text"] for row in result] == articles and all(
        row["by_vote"] for row in result
    )
    assert {row["path"] for row in result} == {"body>div.w>div.k#.t", "body>section"}


COMMENTS = "<div id=comments><article class=comment><p>{2}</article><article><p>{2}</article></div>"
# Each entry pairs a template for a two-part article, {0} and {1}, with the text expected between the parts.
LAYOUTS = [
    (
        "<main><div class=intro><p>{0}</div><div class=ad>{2}</div><div class=text><p>{1}</div></main>",
        "",
    ),
    ("<div><div class=lead>{0}</div><div class=text>{1}</div></div>", ""),
    (
        "<div class=lead>{0}</div><div class=entry>{1}</div><div class=x>"
        + LONG_TEXT[:400]
        + "</div>",
        "",
    ),
    (
        "<article><p>{0}<section id=discussion>{1}</section><section id=comments>{2}</section></article>",
        "",
    ),
    (
        "<div class=content-sidebar-wrap><article><p>{0}<p>{1}</article><div class=sidebar>{2}</div></div>",
        "",
    ),
    (
        "<main><div class=sidebar-layout><div class=entry-content><p>{0}<p>{1}</div></div></main>",
        "",
    ),
    (
        '<article class="post topic-social"><p>{0}<h2>Title</h2><p>{1}<p class=share>x</article>',
        "Title",
    ),
    (
        '<article class="post social"><p>{0}<h2 id=side-effects>Effects</h2><p>{1}</article>',
        "Effects",
    ),
    (
        "<article><p>{0}<pre><code>x <span class=hljs-comment># y</span></code></pre><p>{1}</article>",
        "x # y",
    ),
    (
        "<article><p>{0}<div><ul><li><a href=a>A</a><li><a href=b>B</a></ul></div><p>{1}</article>",
        "A\nB",
    ),
]


def test_extracts_full_articles_without_comments_ads_or_boilerplate(spark):
    rows, expected = [], []
    for host, (layout, middle_text) in enumerate(LAYOUTS):
        for n in range(20):
            first = prose(n, 60 + 3 * n)
            second = prose(100 + n, 120)
            noise = prose(200 + n, 200)
            source = f"<nav>{LINKS}</nav>{layout}{COMMENTS}<footer>end</footer>".format(
                first, second, noise
            )
            rows.append((len(rows), f"https://host{host}.example/{n}", source))
            expected.append("\n".join(filter(None, [first, middle_text, second])))
    result = collect_records(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert [
        row["url"]
        for row, text in zip(result, expected, strict=True)
        if row["text"] != text
    ] == []


def test_path_ranking_matches_reference_vote_counts_including_ties(spark):
    templates = {"a": "ab" * 12 + "cc", "b": "aabbcd", "c": "e"}
    pages = [
        (
            host,
            f"<div class={name}>{prose(n % 20, 60)}</div>"
            + f"<div>{prose(n, 20, 'bb')}</div>" * (n < 4),
        )
        for host, names in templates.items()
        for n, name in enumerate(names)
    ]
    expected = {}
    for host in templates:
        parsed = [
            ParsedPage(source) for page_host, source in pages if page_host == host
        ]
        candidates = {
            (part.path, page.text_of(part))
            for page in parsed
            for part in page.best_parts()
        }
        votes = Counter(path for path, _ in candidates)
        if top_paths := [
            (n, path) for path, n in votes.items() if n >= max(2, 0.1 * votes.total())
        ]:
            expected[host] = sorted(top_paths, reverse=True)
    assert [[n for n, _ in top_paths] for top_paths in expected.values()] == [
        [10, 10, 4],
        [4, 2, 2],
    ]
    assert (
        dict(
            rank_content_paths(
                make_df(spark, PAGES_SCHEMA, [(0, *page) for page in pages])
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = "".join(f"<p>line {n}" for n in range(30_000))
    rows = [
        (None, None, "<p>a"),
        (1, "no url", None),
        (2, "", ""),
        (3, "x.example", long_html),
    ]
    rows += [(4, "/", "b")] * 2
    result = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    texts = [row["text"] for row in collect_records(result, "page_id")]
    assert texts == [
        "",
        "",
        "\n".join(f"line {n}" for n in range(30_000)),
        "b",
        "b",
        "a",
    ]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()
