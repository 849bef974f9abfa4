"""Tests for main text extraction. The inline pages are synthetic and not in the training data."""

import re
from html import unescape

import pytest

from pageloom.llm.html.extraction import extract_main_text, train_labeller
from pageloom.llm.html.leaves import parse_leaves, leaves_to_text
from pageloom.sources.tables import read_table
from tests.builders import row_multiset, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string, text string"

TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = (
    "The old harbour bridge reopened on Monday after two years of repairs, and the first trams"
    " crossed it shortly before dawn while a small crowd watched from the quay and waved at the"
    " drivers."
)
SECOND = (
    "Engineers replaced every cable and most of the deck. The council expects the work to last for"
    " sixty years, although the final bill, which is still being argued over, may be twice the"
    " estimate."
)
COMMENT = "I crossed it this morning and cannot say that I noticed any difference at all, to be honest."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
STORY_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND}</p><p>It is toll free.</p>"
STORY_TEXT = "\n".join([TITLE, FIRST_PARAGRAPH, "Costs", SECOND, "It is toll free."])

LAYOUTS = {
    "tags": f"""<header><p>The Daily Tide, since 1901</p><nav>{MENU_HTML}</nav></header>
        <main><article>{STORY_HTML}</article>
        <section id="comments"><h3>2 comments</h3>
        <article><p>{COMMENT}</p></article></section></main>
        <aside><h3>About us</h3><p>{COMMENT}</p></aside><footer><p>© The Daily Tide</p></footer>""",
    "classes": f"""<div class="cookie-banner">This site stores cookies. <button>OK</button></div>
        <div class="layout has-sidebar"><div id="topNav">{MENU_HTML}</div>
        <div class="post-body">{STORY_HTML}</div>
        <div class="comment-list"><div class="comment"><b>Sam</b><p>{COMMENT}</p></div></div>
        <div class="sidebar"><p>{COMMENT}</p></div></div>
        <div class="site-footer">Made by us.</div>""",
    "interrupted": f"""<nav>{MENU_HTML}</nav><article>
        {STORY_HTML.replace("<h2>", '<div class="ad">Buy boats</div><h2>')}
        <form><label>Get our letter every week</label><input><button>Send</button></form>
        </article>""",
    "nameless": f"""<div><div><a href="/">Tide</a></div>{MENU_HTML}</div><div class="x1">{STORY_HTML}</div>
        <div class="x2"><h4>More</h4>{MENU_HTML}</div><div class="x3">© 2024 The Daily Tide</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{STORY_HTML}</table>
        <center><a>Imprint</a> | <a>Contact</a></center>""",
    "bare": STORY_HTML,
    "misleading id": f"""<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <section id="privacy"><h2>Costs</h2><p>{SECOND}</p></section><p>It is toll free.</p>
        <section id="comments"><h3>Comments</h3><p>{COMMENT}</p></section></article>""",
    "inline advert": f"""<nav>{MENU_HTML}</nav><article>
        {STORY_HTML.replace(" trams", ' <span class="ad">Buy <b>boats</b></span> trams')}</article>""",
}


@pytest.fixture(scope="module")
def labeller(spark, samples):
    return train_labeller(read_table(spark, str(samples / "sf0.001"), "pages"))


def extracted(spark, labeller, *pages):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, html, "clash") for page_id, html in enumerate(pages)],
    )
    return [row.text for row in sorted(extract_main_text(pages_df, labeller).collect())]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d&amp;e&nbsp;&#233;<p>f<br>g", ["a bc d&e é", "f", "g"]),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- c -->a',
            ["a"],
        ),
        ("<div>a<div>b</div>c</span></div></div>d", ["a", "b", "c", "d"]),
        (
            "<p>a<svg><text>x</text></svg>b<noscript><p>y</p></noscript><![odd]>c",
            ["abc"],
        ),
        ("1 < 2 & 3", ["1 < 2 & 3"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=range(7),
)
def test_parse_leaves_returns_visible_text_blocks(html, texts):
    assert [leaf.text for leaf in parse_leaves(html)] == texts


def test_leaves_to_text_preserves_spacing_within_block():
    leaves = parse_leaves('<p>a<i class="ad">b</i> <i hidden>c</i>d <p>e')
    assert [leaf.text for leaf in leaves] == list("abcde")
    assert leaves_to_text(leaves) == "ab cd\ne"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, labeller, layout):
    assert extracted(spark, labeller, LAYOUTS[layout]) == [STORY_TEXT]


def test_extracts_exact_article_from_held_out_pages(spark, samples, labeller):
    pages_df = read_table(spark, str(samples / "sf0.01"), "pages")
    for html, text in extract_main_text(pages_df, labeller, carry=["html"]).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        assert text.split("\n") == [
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        ]


def test_long_page_is_not_truncated(spark, labeller):
    html = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}</p>' * 6000}</article><footer>The end</footer>"
    assert extracted(spark, labeller, html) == ["\n".join([FIRST_PARAGRAPH] * 6000)]


def test_pages_without_content_yield_empty_text_and_are_not_dropped(spark, labeller):
    rows = [
        (1, "u", None),
        (1, "u", None),
        (None, None, ""),
        (2, "v", f"<nav>{MENU_HTML}</nav>"),
    ]
    result_df = extract_main_text(make_df(spark, PAGE_SCHEMA, rows), labeller)
    assert row_multiset(result_df) == {
        (1, "u", ""): 2,
        (None, None, ""): 1,
        (2, "v", ""): 1,
    }


def test_training_and_extraction_handle_empty_input(spark):
    empty_df = make_df(spark, PAGE_SCHEMA, [])
    assert extract_main_text(
        empty_df, train_labeller(empty_df, laid_out_pages=5, steps=2)
    ).isEmpty()
