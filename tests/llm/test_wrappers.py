"""Tests for main-text extraction. All sites and pages are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earnspan.llm.outlines import outline
from earnspan.llm.wrappers import extract_main_text, extract_cohort_text
from tests.llm import sites
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_cohort_texts(*pages):
    return [text for text, _ in extract_cohort_text([outline(page) for page in pages])]


def unmarked_page(seed):
    """Return a page with no semantic markup identifying its content, and its article text."""
    rng = random.Random(seed)
    title, *body = (
        generate_text(rng, rng.randint(30, 60)) for _ in range(rng.randint(4, 9))
    )
    banner = "<section>Sale ends today</section>" if seed % 2 else ""
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(rng, 1)}</a>'
        for n in range(rng.randint(3, 6))
    )
    html = (
        f"<div>The Daily Example, since 1901</div>{banner}<div><ul>{menu}</ul></div>"
        f"<div><h1>{title}</h1>{''.join(f'<p>{paragraph}' for paragraph in body)}<p>Tell a friend!</div>"
        f"<div>{generate_text(rng, 5)}</div><div>{'Terms and conditions apply. ' * 200}</div>"
    )
    return html, "\n".join([title, *body])


def test_alignment_alone_separates_template_from_content():
    pages, articles = zip(*map(unmarked_page, range(12)))
    assert extract_cohort_texts(*pages) == list(articles)
    assert "Terms and conditions" in extract_cohort_texts(pages[0])[0]


@pytest.mark.parametrize("outer", sites.LAYOUT_TEMPLATES)
def test_removes_unmarked_comments_sidebars_and_ads(outer):
    for layout in product(
        [outer],
        sites.ARTICLE_TEMPLATES,
        sites.PARAGRAPH_TEMPLATES,
        sites.COMMENT_TEMPLATES,
    ):
        pages, articles = zip(
            *[sites.render_site_page(*layout, seed) for seed in range(9)]
        )
        assert extract_cohort_texts(*pages) == list(articles), layout


@pytest.mark.parametrize("n_pages", [1, 6])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize(
    "body",
    [
        "<h2>SHORT</h2><div><p>LONG<p>SHORT</div>" * 3,
        "<div class=part><h2>SHORT</h2><div class=x>LONG</div><div class=x>LONG</div></div>"
        * 3,
        "<section><div>LONG</div><div>LONG</div></section><section><div>SHORT</div></section>",
        "<div class=lead>SHORT</div><div class=start><p>LONG</div><div class=end><p>LONG</div>",
        "<p>LONG<p>LONG<div class=code><pre>SHORT</pre></div>",
        "<p>LONG<table><tr><th>SHORT<th>SHORT<tr><td>SHORT<td>SHORT</table>",
        "<p>LONG<ol><li><h4>SHORT</h4>LONG<li><h4>SHORT</h4>LONG</ol>",
        "<p>LONG<div class=fact><div>SHORT</div><p>SHORT</div><p>LONG<blockquote><p>SHORT",
    ],
)
def test_multi_section_article_is_extracted_in_full(body, tag, n_pages):
    rng, pages, articles = random.Random(0), [], []
    html = f"<nav>Home</nav><{tag} class=story><h1>SHORT</h1>{body}</{tag}><footer>Bye</footer>"
    for _ in range(n_pages):
        blocks = [
            generate_text(rng, 40 if kind == "LONG" else 5)
            for kind in re.findall("[A-Z]{4,}", html)
        ]
        pages.append(re.sub("[A-Z]{4,}", "{}", html).format(*blocks))
        articles.append("\n".join(blocks))
    assert extract_cohort_texts(*pages) == articles


def test_keeps_link_only_headings_and_paragraphs_in_article():
    html = "<article><h2><a href=#a>Part</a></h2><p><a href=/b>Source</a><div><a href=/>Home</a>"
    assert extract_cohort_texts(html) == ["Part\nSource"]


TAGS = (
    "title h1 h2 p div article main header section table tr td ul li pre form".split()
)
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=x>",
    "<div hidden>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS) | st.sampled_from("abc"), min_size=20),
        min_size=1,
    )
)
def test_malformed_html_yields_subsequence_of_input_text(pages):
    for fragments, text in zip(
        pages, extract_cohort_texts(*map("".join, pages)), strict=True
    ):
        remaining = iter(fragments)
        assert all(letter in remaining for letter in text.replace("\n", ""))


def test_removes_marked_boilerplate_from_single_page():
    html = """<html><head><title>Site</title><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">OK?</div>
        <main><article><header><h1>Fish &amp; chips</h1></header>
        <p>One  <b>bo</b>ld\n word&#33;<br>Two<span hidden>unseen</span><!-- <p>no</p> -->
        <div class="ad">Buy</div><ul><li>a <a href="/x" title="1 > 0">link</a> here<li>1 < 2</ul>
        <form><label>Mail</label></form></article>
        <section id="comments"><article><p>First, and longer than the story.</article></section>
        </main><aside>More</aside><footer>Bye</footer>"""
    assert extract_cohort_texts(html) == [
        "Fish & chips\nOne bold word!\nTwo\na link here\n1 < 2"
    ]


def test_form_wrapping_whole_page_is_not_boilerplate():
    html = "<form><nav>Home</nav><h1>Title</h1><p>The story</form>"
    assert extract_cohort_texts(html) == ["Title\nThe story"]


@pytest.mark.parametrize("ending", ["", "<p>Edition {}"])
def test_duplicated_article_is_not_treated_as_template(ending):
    article = "<h1>Title</h1><p>A story that was mirrored many times over."
    pages = [
        f"<div class=ad>{n}</div><article>{article}{ending.format(n)}" for n in range(8)
    ]
    assert all(
        text.startswith("Title\nA story") for text in extract_cohort_texts(*pages)
    )


def test_deep_and_wide_pages_keep_all_their_text():
    assert extract_cohort_texts("<div>" * 5000 + "deep") == ["deep"]
    wide_html = "".join(f"<h2>h{n}</h2><div>p{n}</div>" for n in range(5000))
    assert extract_cohort_texts(wide_html)[0].count("\n") == 9999


@pytest.mark.parametrize("depth", [99, 150, 5000])
@pytest.mark.parametrize("tag", ["div", "blockquote"])
def test_removes_boilerplate_and_hidden_text_at_any_depth(tag, depth):
    boilerplate = "".join(
        f"<{name}>No</{name}>" for name in ("nav", "aside", "footer", "form")
    )
    boilerplate += (
        "<div class=ad><div>No</div>No</div><span hidden>No</span><button>No</button>"
    )
    html = f"<title>Title</title>{f'<{tag}>' * depth}<h1>Title</h1>{boilerplate}<p>The story"
    assert extract_cohort_texts(html, html) == ["Title\nThe story"] * 2


def test_deeply_nested_end_tags_close_matching_elements():
    nested_html = "<div>" * 150 + "No" + "</div>" * 150
    pages = [
        f"<div {attr}>{nested_html}Nor this</div><p>The story"
        for attr in ("hidden", "class=ad")
    ]
    assert extract_cohort_texts(*pages) == ["The story"] * 2


def test_deeply_nested_form_wrapping_whole_page_is_not_boilerplate():
    html = "<div>" * 150 + "<form><h1>Title</h1><nav>Home</nav><p>The story</form>"
    assert extract_cohort_texts(html) == ["Title\nThe story"]


def test_extracts_text_for_every_row_regardless_of_host_size(spark):
    hot_host_rows = [
        (n, f"https://hot.example/{n}", *unmarked_page(n)) for n in range(200)
    ]
    long_text = "word " * 300_000
    edge_cases = [
        (300, None, "<p>No address", "No address"),
        (301, "https://a.example", None, ""),
        (302, "https://b.example", "", ""),
        (None, "::", f"<p>{long_text}", long_text.strip()),
        hot_host_rows[0],
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [row[:3] for row in hot_host_rows + edge_cases])
    )
    expected = make_df(
        spark, PAGES_SCHEMA, [(*row[:2], row[3]) for row in hot_host_rows + edge_cases]
    )
    actual = extract_main_text(pages.withColumn("text", pages.url), cohort_pages=8)
    assert rows_of(actual.drop("n_template_blocks")) == rows_of(expected)


def extract_host_texts(spark, pages):
    rows = [(n, f"https://large.example/{n}", html) for n, html in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)).collect()
        )
    ]


@pytest.mark.parametrize(
    "usual", ["<article><h1>{}</h1><p>{}", "<div>Hi</div><div><h1>{}</h1>{}"]
)
def test_removes_template_from_rare_layout_on_large_host(spark, usual):
    rng = random.Random(2)
    contents = [(generate_text(rng, 6), generate_text(rng, 40)) for _ in range(990)]
    common_pages = [
        (usual.format(*content), "\n".join(content)) for content in contents
    ]
    pages, articles = zip(*common_pages, *map(unmarked_page, range(10)))
    assert extract_host_texts(spark, pages) == list(articles)


def test_rare_layout_keeps_varying_headline_and_counts_duplicates_once(spark):
    rng = random.Random(3)
    contents = [(generate_text(rng, 6), generate_text(rng, 40)) for _ in range(600)]
    layouts = ["<header><h1>{}</h1></header><div class=a><p>{}"] * 5
    layouts += ["<article><h1>{}</h1><p>{}"] * 595
    layouts += [
        f"<div class=ad>{n}</div><div class=b><h1>{{}}</h1><p>{{}}" for n in range(40)
    ]
    contents += [("Mirrored", generate_text(rng, 40))] * 40
    pages = [layout.format(*content) for layout, content in zip(layouts, contents)]
    assert extract_host_texts(spark, pages) == list(map("\n".join, contents))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0
