import html
import re

import pytest

from shelfcast.llm.html_extraction import extract_articles
from shelfcast.llm.html_tree import parse
from shelfcast.llm.queries import page_articles
from shelfcast.llm.wrappers import assign_slots, induce_wrapper
from tests.compare import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic site templates. Only the first uses semantic markup to identify its sections.
LAYOUTS = {
    "marked.example": """<body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookie-notice">{other}</div><main><article><header><h1>{title}</h1>
        <p>{other}</p></header>{body}<div class="x">Tell your friends</div>
        <div class="ad-slot">{other}</div><section class="comments"><article><p>{long}</p></article>
        </section></article></main><aside>{long}</aside><form><p>{other}</p></form>""",
    "soup.example": """<div><div><h1>The Soup</h1><a href="/">{other}</a></div>{extra}
        <div><div><h1>{title}</h1><div>{body}<p>Thanks for reading The Soup.</p></div></div>
        <div><p>{other}</p></div></div><div><p>{legal}</p></div></div>""",
    "table.example": """<form><table><tr><td><a href="/">Home</a><br><a href="/x">{other}</a>
        <td><h1>{title}</h1>{body}<td>{legal}</table></form>""",
}


def generate_page(layout, seed):
    blocks = [
        generate_text(seed, 5),
        *[generate_text(100 * seed + n, 30) for n in range(1 + seed % 4)],
    ]
    page = layout.format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        other=generate_text(-seed - 1_000, 4),
        long=generate_text(-seed - 2_000, 200),
        legal=generate_text(3_000, 150),
        extra="<center>Sale!</center>" * (seed % 3 == 0),
    )
    return page, "\n".join(blocks)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<p>1 < 2",
            ["a bc &lt; é d", "1 < 2"],
        ),
        ('<script>"<p>x</p>"</SCRIPT ><!-- <p>y --><p title="a>b">z', ["z"]),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></p>e", ["a", "b", "c", "d", "e"]),
        ('<p>a <span class="ad">b <span>c</span></span>d</p><p hidden>e</p>', ["a d"]),
        ("<div>" * 5_000 + "a</div>b", ["a", "b"]),
        ("<p>a&#" + "9" * 5_000 + ";<a " * 50_000, ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "raw", "unclosed", "hidden", "deep", "cut-off"],
)
def test_parse_extracts_text_blocks(page, blocks):
    assert [block.text for block in parse(page).blocks()] == blocks


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<svg><title>x</title><svg><path/></svg><text>y</text></svg>b</p>",
            ["a b"],
        ),
        ("<p>a <button><div>x</div></button> b <video><p>y</p></video> c", ["a b c"]),
        ("<div><p>a<select><option>x</div><p>b <svg/> c", ["a", "b c"]),
        ("<p>a <picture><img></picture> <acronym>b</acronym> c", ["a b c"]),
        ('<pre>a <span class="comment"># b</span></pre>', ["a # b"]),
        (
            '<h2 id="related-work">a</h2><h2 class="related">x</h2><div id="related">y</div>',
            ["a"],
        ),
    ],
    ids=["icon", "controls", "unclosed", "picture", "listing", "anchor"],
)
def test_preserves_text_around_boilerplate_like_elements(page, blocks):
    assert [block.text for block in parse(page).blocks()] == blocks


def test_alignment_assigns_same_slots_despite_optional_node():
    short_page = parse("<div><h2>a</h2><p>b</p></div><div><pre>c</pre></div>")
    long_page = parse(
        "<div><ul><li>x</ul></div><div><h2>a</h2><p>b<p>b</div><div><pre>c</pre></div>"
    )
    wrapper = induce_wrapper([short_page, long_page])
    for page in (short_page, long_page):
        assign_slots(wrapper, page)
    slots = {
        (block.text, block.slot) for block in short_page.blocks() + long_page.blocks()
    }
    assert len(slots) == len({slot for _, slot in slots}) == 4


def test_extracts_articles_with_and_without_semantic_markup(spark):
    pages = [
        (f"http://{host}/{seed}", *generate_page(layout, seed))
        for host, layout in LAYOUTS.items()
        for seed in range(1, 21)
    ]
    result_df = extract_articles(
        make_df(spark, [(n, *page[:2]) for n, page in enumerate(pages)], PAGE_SCHEMA)
    )
    assert_rows_equal(
        result_df, [(n, url, text, len(text)) for n, (url, _, text) in enumerate(pages)]
    )


def test_duplicate_pages_do_not_bias_layout_detection(spark):
    # A synthetic site with unlabeled containers, where most pages are the same error page.
    layout = "<div><p>{other}</p></div><div><h1>{title}</h1>{body}</div>"
    pages = [generate_page(layout, seed) for seed in range(1, 11)]
    pages += [("<p>Not found</p>", "Not found")] * 2_000
    rows = [(n, "http://a.example", page) for n, (page, _) in enumerate(pages)]
    rows = [(n, url, f"{page}<!-- {n} -->") for n, url, page in rows]
    result_df = extract_articles(make_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(result_df, [(n, text) for n, (_, text) in enumerate(pages)])


def test_handles_edge_case_pages_duplicates_and_conflicting_columns(spark):
    article_html = "<article><h1>T</h1><p>Same story</p></article>"
    blocks = ["😀 x"] * 20_000
    pages = [
        ("http://copies.example", f"<div>{n}</div>{article_html}", "T\nSame story")
        for n in range(9)
    ]
    pages += [("http://twice.example", "<p>Only page</p>", "Only page")] * 2
    pages += [
        ("http://two.example", f"<article><h1>T</h1><p>{n}", f"T\n{n}")
        for n in (10, 20)
    ]
    pages += [
        (None, "bare", "bare"),
        (None, None, ""),
        ("", "", ""),
        ("x://y", "<nav>a</nav>", ""),
    ]
    pages += [("http://long.example", "<p>".join(blocks), "\n".join(blocks))]
    pages += [("http://wide.example", "</div><div>".join(blocks), "\n".join(blocks))]
    pages_df = make_df(spark, [(None, *page[:2]) for page in pages], PAGE_SCHEMA)
    result_df = extract_articles(
        corpus.with_conflicting_columns(pages_df, "text", "host", "n_chars")
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    expected = [(url, text, len(text)) for url, _, text in pages]
    assert_rows_equal(result_df.select("url", "text", "n_chars"), expected)
    assert extract_articles(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_articles_query_returns_article_element_text(spark, data_root):
    def extract_article_text(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    rows = corpus.table_rows(data_root / "sf0.01", "pages", "page_id", "html")
    result_df = page_articles(spark, str(data_root / "sf0.01")).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(page_id, extract_article_text(page)) for page_id, page in rows]
    )
