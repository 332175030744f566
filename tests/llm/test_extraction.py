"""Main-text extraction tests. All pages defined here are synthetic, and some are intentionally malformed."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datalathe.llm import extraction, jobs
from datalathe.llm.extraction import extract_main_text
from datalathe.llm.html_lines import extract_text_lines
from datalathe.llm.subsequences import lcs_mask
from datalathe.llm.tables import SCHEMAS
from tests.helpers import read_input, rows, values
from tests.llm.corpus import generate_text

PAGES_SCHEMA = SCHEMAS["pages"]


def make_non_semantic_page(body: str, section: str = "news") -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f"<div>Welcome to {section}</div><div>We use cookies.</div><div>{body}</div><div>All rights reserved</div>"


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=40)] * 2)
def test_lcs_mask_matches_dynamic_programming_reference(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + (left[i] == right[j]),
            lcs_lengths[i, j + 1],
            lcs_lengths[i + 1, j],
        )
    lcs = np.array(left, int)[lcs_mask(np.array(left, int), np.array(right, int))]
    right_iter = iter(right)
    assert len(lcs) == lcs_lengths[-1, -1] and all(value in right_iter for value in lcs)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a <b>b</b>c<br>d&nbsp;\n e<p>&lt;p&gt; &amp;amp; &#x1F600;",
            ["a bc d e", "<p> &amp; 😀"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p><p>"</Script>a<!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        (
            '<div title="a > b">1 < 2</div></span></div><p>cut <a href="',
            ["1 < 2", "cut"],
        ),
        (
            "<p hidden>a<p>b<button>c</button><svg/>d<span class='top-ad'>e</span><script>f",
            ["bd"],
        ),
        (f"<![odd[ x ]]>&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=["spaces", "scripts", "broken tags", "hidden", "absurd references", "deep"],
)
def test_extracts_visible_text_lines(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


def test_removes_section_template_regardless_of_block_boundaries(
    frame, any_size, monkeypatch
):
    monkeypatch.setattr(extraction, "BLOCK_PAGES", 5)
    host_sections = [
        (host, section)
        for host, n in (("big.test", 20), ("small.test", 2))
        for section in ("blog", "shop") * n
    ]
    pages = [
        (
            n,
            f"http://{host}/{section}/{n}?x",
            make_non_semantic_page(generate_text(n, 12), section),
        )
        for n, (host, section) in enumerate(host_sections)
    ]
    result = extract_main_text(frame(PAGES_SCHEMA, pages)).orderBy("page_id").collect()
    assert [row.text for row in result] == [
        generate_text(n, 12) for n in range(len(pages))
    ]
    assert [row.partner_path.split("/")[1] for row in result] == [
        section for _, section in host_sections
    ]
    assert {(row.shared_lines, row.marked_lines) for row in result} == {(3, 0)}


def test_removes_only_common_subsequence_lines_within_same_host(frame):
    body_quoting_header = f"{generate_text(1, 20)}</div><div>Welcome to news"
    pages = [
        (1, "http://a.test/1", make_non_semantic_page(body_quoting_header)),
        (2, "HTTP://A.test/2", make_non_semantic_page(generate_text(2, 20))),
    ]
    texts = values(
        extract_main_text(
            frame(
                PAGES_SCHEMA,
                [*pages, (3, "http://b.test/1", make_non_semantic_page("alone"))],
            )
        ),
        "text",
    )
    assert texts[:2] == [
        f"{generate_text(1, 20)}\n\nWelcome to news",
        generate_text(2, 20),
    ]
    assert (
        texts[2] == "Welcome to news\n\nWe use cookies.\n\nalone\n\nAll rights reserved"
    )


def test_duplicate_pages_keep_content_and_long_boilerplate_is_removed(frame):
    article = generate_text(1, 200)
    duplicate_pages = [
        (n, f"http://a.test/story/{n}", make_non_semantic_page(article))
        for n in range(30)
    ]
    same_host_pages = [
        (30, "http://a.test/story/0", make_non_semantic_page(f"{article}<!-- 1 -->")),
        (31, "http://a.test/x", make_non_semantic_page("hi")),
    ]
    content_only_pages = [
        (32 + n, f"http://b.test/{n}", f"<div>{article}</div><!-- {n} -->")
        for n in range(2)
    ]
    boilerplate_heavy_pages = [
        (
            34 + n,
            f"http://c.test/{n}",
            make_non_semantic_page(generate_text(n, 8), generate_text(9, 40)),
        )
        for n in range(2)
    ]
    texts = values(
        extract_main_text(
            frame(
                PAGES_SCHEMA,
                duplicate_pages
                + same_host_pages
                + content_only_pages
                + boilerplate_heavy_pages,
            )
        ).orderBy("page_id"),
        "text",
    )
    assert texts[:31] == [article] * 31 and texts[32:] == [
        article,
        article,
        generate_text(0, 8),
        generate_text(1, 8),
    ]


def test_uses_markup_to_remove_page_specific_boilerplate_and_keep_shared_content(frame):
    def make_page(n: int) -> str:
        return f"""<body class="sidebar"><header>Site</header><ul><li><a href=/>Step {n}</a> | </ul>
        <div class="has-sidebar"><div class="ad">Offer {n}</div><article><header><h1>Title {n}</h1></header>
        <p>{generate_text(n, 30)}<p>Under a free licence.<div>Tell a friend</div><form>Mail {n}<input></form>
        <section id="comments"><article><p>Nice {n}</article></section></article><aside>More {n}</aside></div>
        <div>Visitor {n}</div><footer>Bye</footer>"""

    pages = frame(
        PAGES_SCHEMA, [(n, f"http://a.test/{n}", make_page(n)) for n in range(2)]
    )
    expected = [
        f"Title {n}\n\n{generate_text(n, 30)}\n\nUnder a free licence."
        for n in range(2)
    ]
    assert values(extract_main_text(pages), "text") == expected
    diff_only_row = extract_main_text(pages, trust_markup=False).first()
    assert "Offer 0" in diff_only_row.text and (
        diff_only_row.shared_lines,
        diff_only_row.marked_lines,
    ) == (4, 0)


def test_preserves_content_when_markup_resembles_boilerplate(frame):
    expected_by_html = {
        "<form><p>Sign in</p><article><p>Story<form><article>Preview</article></form></article><p>Mail</form>": "Story",
        "<form><p>Sign in</form>": "",
        '<form id="comments"><article><p>Nice</article></form>': "",
        '<article class="category-social tag-cookies"><p>Story<div class="tag-menu">Baking</div></article>': "Story",
        '<div class="post tag-ads"><p>Story</div><div class="category-nav">Baking</div>': "Story",
        '<h2 id="related-work">Related work</h2><p>Story<h2 class="related">See also</h2>': "Related work\n\nStory",
        '<div><a HREF="/">Home</a></div><a name="top"><div>Story</div>': "Story",
        '<p style="backface-visibility: hidden">Story<span style="Visibility : hidden">bait</span>': "Story",
    }
    pages = frame(
        PAGES_SCHEMA,
        [(n, f"http://site{n}.test/", page) for n, page in enumerate(expected_by_html)],
    )
    assert rows(extract_main_text(pages).select("page_id", "text")) == list(
        enumerate(expected_by_html.values())
    )


def test_handles_edge_cases_column_collisions_and_empty_input(cluttered):
    long_pages = [
        "".join(
            f"<p>{generate_text(n, 1)} {n} {suffix}<div>***</div>"
            for n in range(20_000)
        )
        for suffix in "ab"
    ]
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (None, "http://a.test", "<p>é😀"),
        (None, "http://a.test", "<p>é😀"),
    ]
    edge_cases += [(3, None, "<p>same<p>one"), (4, "no host", "<p>same<p>other")]
    edge_cases += [
        (5 + n, f"http://long.test/{n}", page) for n, page in enumerate(long_pages)
    ]
    result = rows(
        extract_main_text(
            cluttered(PAGES_SCHEMA, edge_cases).selectExpr(
                "*", "1 as text", "2 as lines"
            )
        )
    )
    assert [row[2:4] for row in result[:4]] == [("é😀", 2)] * 2 + [("", 0)] * 2
    assert [row[2] for row in result[4:6]] == ["same\n\none", "same\n\nother"]
    assert [(row[2].count("\n\n") + 1, row[5]) for row in result[6:]] == [
        (20_000, 20_000)
    ] * 2
    assert extract_main_text(cluttered(PAGES_SCHEMA, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_input(data_dir, "pages").set_index("page_id").html
    assert (
        dict(jobs.page_texts(spark, data_dir).select("page_id", "text").collect())
        == pages.map(extract_article).to_dict()
    )
